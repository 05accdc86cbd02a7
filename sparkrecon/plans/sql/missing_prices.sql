SELECT v.price_date, v.security_id, m.security_name, m.asset_class,
       v.close_price AS vendor_price,
       'MISSING - NOT LOADED IN INTERNAL SYSTEM' AS issue
FROM vendor_prices v
LEFT JOIN internal_prices i ON v.price_date = i.price_date AND v.security_id = i.security_id
LEFT JOIN securities_master m ON v.security_id = m.security_id
WHERE i.close_price IS NULL
