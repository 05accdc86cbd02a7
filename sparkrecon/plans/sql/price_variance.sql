WITH p AS (SELECT v.price_date, v.security_id, m.security_name, m.asset_class,
                  v.close_price AS vendor_price, i.close_price AS internal_price,
                  CAST(v.close_price * 10000 AS HUGEINT) AS vv,
                  CAST(i.close_price * 10000 AS HUGEINT) AS ii
           FROM vendor_prices v
           JOIN internal_prices i ON v.price_date = i.price_date AND v.security_id = i.security_id
           JOIN securities_master m ON v.security_id = m.security_id),
     q AS (SELECT *,
                  CASE WHEN vv <> 0 THEN
                      CAST((CASE WHEN vv < 0 THEN -1 ELSE 1 END)
                           * ((2 * ABS(ii - vv) * 1000000 + ABS(vv)) // (2 * ABS(vv))) AS DECIMAL(20,0)) * 0.0001
                  END AS pct
           FROM p)
SELECT price_date, security_id, security_name, asset_class, vendor_price, internal_price,
       CAST(internal_price - vendor_price AS DECIMAL(13,4)) AS price_diff,
       CAST(pct AS DECIMAL(20,4)) AS pct_diff,
       CASE WHEN pct > 10 THEN 'CRITICAL — ESCALATE IMMEDIATELY'
            WHEN pct > 5 THEN 'HIGH — REVIEW TODAY'
            ELSE 'MEDIUM — INVESTIGATE' END AS severity
FROM q
WHERE pct > 1
