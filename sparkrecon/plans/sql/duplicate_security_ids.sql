WITH v AS (SELECT security_id, security_name, asset_class, currency, exchange, COUNT(*) AS n
           FROM securities_master GROUP BY ALL)
SELECT security_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions
FROM v GROUP BY security_id HAVING SUM(n) > 1
