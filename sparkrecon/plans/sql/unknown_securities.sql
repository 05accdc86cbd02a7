WITH u AS (SELECT security_id, 0 AS src FROM vendor_prices
           UNION ALL SELECT security_id, 1 FROM internal_prices
           UNION ALL SELECT security_id, 2 FROM txns)
SELECT security_id,
       CAST(SUM(CASE WHEN src = 0 THEN 1 ELSE 0 END) AS BIGINT) AS vendor_rows,
       CAST(SUM(CASE WHEN src = 1 THEN 1 ELSE 0 END) AS BIGINT) AS internal_rows,
       CAST(SUM(CASE WHEN src = 2 THEN 1 ELSE 0 END) AS BIGINT) AS txn_rows
FROM u
WHERE security_id IS NOT NULL
  AND security_id NOT IN (SELECT security_id FROM securities_master WHERE security_id IS NOT NULL)
GROUP BY security_id
