SELECT price_date, security_id, COUNT(*) AS rows, COUNT(DISTINCT loaded_at) AS loads
FROM internal_prices GROUP BY price_date, security_id HAVING COUNT(*) > 1
