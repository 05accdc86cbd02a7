WITH s AS (
    WITH p AS (SELECT v.price_date, v.security_id, m.security_name, m.asset_class,
                      v.close_price AS vendor_price, i.close_price AS internal_price,
                      CAST(v.close_price * 10000 AS HUGEINT) AS vv,
                      CAST(i.close_price * 10000 AS HUGEINT) AS ii
               FROM vendor_prices v
               LEFT JOIN internal_prices i ON v.price_date = i.price_date AND v.security_id = i.security_id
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
)
SELECT *,
       CASE WHEN upper(security_id) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(security_id) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(security_id) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(security_id) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(security_id) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(security_id) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(security_id) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(security_id) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS security_id_fill,
       CASE WHEN upper(security_name) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(security_name) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(security_name) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(security_name) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(security_name) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(security_name) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(security_name) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(security_name) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS security_name_fill,
       CASE WHEN upper(asset_class) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(asset_class) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(asset_class) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(asset_class) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(asset_class) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(asset_class) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(asset_class) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(asset_class) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS asset_class_fill,
       CASE WHEN upper(severity) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(severity) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(severity) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(severity) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(severity) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(severity) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(severity) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(severity) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS severity_fill
FROM s
