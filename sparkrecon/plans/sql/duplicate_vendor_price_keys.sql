SELECT price_date, security_id, COUNT(*) AS rows
FROM vendor_prices GROUP BY price_date, security_id HAVING COUNT(*) > 1
