-- Holdings at the last positive price up to the statement, found by an as-of join.
WITH held AS (
    SELECT statement_date, account_id, security_id, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM custody_positions) GROUP BY ALL HAVING coalesce(sum(quantity), 0) <> 0
),
v AS (SELECT DISTINCT security_id, price_date, close_price FROM vendor_prices WHERE close_price > 0),
latest AS (
    SELECT DISTINCT security_id, price_date, close_price FROM internal_prices
    QUALIFY rank() OVER (PARTITION BY security_id, price_date ORDER BY loaded_at DESC) = 1
),
i AS (SELECT * FROM latest WHERE close_price > 0),
currencies AS (
    SELECT security_id, min(currency) AS currency FROM securities_master
    GROUP BY security_id HAVING count(DISTINCT currency) = 1
),
priced AS (
    SELECT h.*, c.currency, v.close_price AS vp, i.close_price AS ip
    FROM held h
    ASOF LEFT JOIN v ON v.security_id = h.security_id AND v.price_date <= h.statement_date
    ASOF LEFT JOIN i ON i.security_id = h.security_id AND i.price_date <= h.statement_date
    LEFT JOIN currencies c ON c.security_id = h.security_id
),
totals AS (
    SELECT statement_date, account_id, currency, count(*) AS holdings,
           count(*) FILTER (vp IS NULL OR ip IS NULL) AS unpriced,
           coalesce(sum(CAST(units AS HUGEINT) * CAST(vp * 10000 AS HUGEINT)) FILTER (ip IS NOT NULL), 0) AS vendor,
           coalesce(sum(CAST(units AS HUGEINT) * CAST(ip * 10000 AS HUGEINT)) FILTER (vp IS NOT NULL), 0) AS internal
    FROM priced GROUP BY ALL
)
SELECT statement_date, account_id, currency, holdings, unpriced,
       CAST(vendor AS DECIMAL(30, 0)) * 0.0001, CAST(internal AS DECIMAL(30, 0)) * 0.0001,
       CAST(internal - vendor AS DECIMAL(30, 0)) * 0.0001,
       CASE WHEN vendor <> 0 THEN CAST(sign(internal - vendor) * sign(vendor) AS DECIMAL(2, 0))
            * CAST((2000000 * abs(internal - vendor) + abs(vendor)) // (2 * abs(vendor)) AS DECIMAL(25, 0)) * 0.0001 END
FROM totals
