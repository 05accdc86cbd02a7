WITH cur AS (SELECT * FROM internal_prices
             QUALIFY ROW_NUMBER() OVER (PARTITION BY price_date, security_id ORDER BY loaded_at DESC) = 1),
     s AS (SELECT price_date, security_id, close_price AS c,
                  LAG(close_price) OVER (PARTITION BY security_id ORDER BY price_date) AS p
           FROM cur),
     k AS (SELECT *, CAST(c * 10000 AS HUGEINT) AS cc, CAST(p * 10000 AS HUGEINT) AS pp
           FROM s WHERE p <> 0 AND c IS NOT NULL AND ABS(c - p) * 100 > 5 * ABS(p))
SELECT k.price_date, k.security_id, m.security_name, k.p AS prev_close, k.c AS current_price,
       CAST(CAST((CASE WHEN (cc - pp < 0) <> (pp < 0) THEN -1 ELSE 1 END)
                 * ((2 * ABS(cc - pp) * 10000 + ABS(pp)) // (2 * ABS(pp))) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(20,2)) AS day_over_day_chg_pct,
       CASE WHEN ABS(k.c - k.p) * 100 > 10 * ABS(k.p) THEN 'CRITICAL MOVE — VERIFY SOURCE'
            ELSE 'LARGE MOVE — REVIEW' END AS flag
FROM k JOIN securities_master m ON k.security_id = m.security_id
