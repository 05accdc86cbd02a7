WITH p AS (SELECT v.price_date, v.close_price AS v, i.close_price AS i
           FROM vendor_prices v
           LEFT JOIN internal_prices i ON v.price_date = i.price_date AND v.security_id = i.security_id),
     s AS (SELECT price_date, COUNT(*) AS total_securities,
                  CAST(SUM(CASE WHEN i IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_prices,
                  CAST(SUM(CASE WHEN i IS NOT NULL AND v > 0 AND ABS(i - v) * 100 > 1 * v THEN 1 ELSE 0 END) AS BIGINT)
                      AS price_discrepancies,
                  CAST(SUM(CASE WHEN i IS NOT NULL AND v > 0 AND ABS(i - v) * 100 > 10 * v THEN 1 ELSE 0 END) AS BIGINT)
                      AS critical_issues
           FROM p GROUP BY price_date)
SELECT price_date, total_securities, missing_prices, price_discrepancies, critical_issues,
       CAST(CAST((2 * CAST(missing_prices + price_discrepancies AS HUGEINT) * 10000 + total_securities)
                 // (2 * CAST(total_securities AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))
           AS error_rate_pct
FROM s
