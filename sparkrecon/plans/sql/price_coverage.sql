SELECT COALESCE(v.price_date, i.price_date) AS price_date,
       COALESCE(v.security_id, i.security_id) AS security_id,
       v.close_price AS vendor_price,
       i.close_price AS internal_price,
       CASE WHEN v.present IS NULL THEN 'MISSING IN VENDOR'
            WHEN i.close_price IS NULL THEN 'MISSING IN INTERNAL'
            WHEN v.close_price IS NULL THEN 'MISSING IN VENDOR'
            ELSE 'MATCHED' END AS status
FROM (SELECT *, TRUE AS present FROM vendor_prices) v
FULL OUTER JOIN internal_prices i ON v.price_date = i.price_date AND v.security_id = i.security_id
