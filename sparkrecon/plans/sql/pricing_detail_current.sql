WITH cur AS (SELECT * FROM internal_prices
             QUALIFY ROW_NUMBER() OVER (PARTITION BY price_date, security_id ORDER BY loaded_at DESC) = 1),
     p AS (SELECT v.price_date, v.security_id, m.security_name, m.asset_class,
                  v.close_price AS vendor_price, i.close_price AS internal_price,
                  CAST(v.close_price * 10000 AS HUGEINT) AS vv,
                  CAST(i.close_price * 10000 AS HUGEINT) AS ii
           FROM vendor_prices v
           LEFT JOIN cur i ON v.price_date = i.price_date AND v.security_id = i.security_id
           LEFT JOIN securities_master m ON v.security_id = m.security_id),
     q AS (SELECT *,
                  CASE WHEN vv <> 0 THEN
                      CAST((CASE WHEN (ii - vv < 0) <> (vv < 0) THEN -1 ELSE 1 END)
                           * ((2 * ABS(ii - vv) * 1000000 + ABS(vv)) // (2 * ABS(vv))) AS DECIMAL(20,0)) * 0.0001
                  END AS pct
           FROM p)
SELECT price_date, security_id, security_name, asset_class, vendor_price, internal_price,
       CAST(pct AS DECIMAL(20,4)) AS pct_diff,
       CASE WHEN internal_price IS NULL THEN 'MISSING PRICE'
            WHEN pct > 10 THEN 'CRITICAL'
            WHEN pct > 5 THEN 'HIGH'
            WHEN pct > 1 THEN 'MEDIUM'
            ELSE 'OK' END AS severity
FROM q
