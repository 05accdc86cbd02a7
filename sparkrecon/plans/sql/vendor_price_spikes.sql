-- Neighbours are found by comparing row numbers within a security.
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date) AS n
    FROM (SELECT DISTINCT price_date, security_id, close_price FROM vendor_prices WHERE close_price > 0)
),
booked AS (SELECT price_date, security_id, arg_max_null(close_price, loaded_at) AS price FROM internal_prices GROUP BY ALL)
SELECT x.price_date, x.security_id, a.close_price, x.close_price, b.close_price, k.price,
       abs(k.price - x.close_price) <= 0.01 * x.close_price
FROM p x JOIN p a ON a.security_id = x.security_id AND a.n = x.n - 1
JOIN p b ON b.security_id = x.security_id AND b.n = x.n + 1
LEFT JOIN booked k ON k.price_date = x.price_date AND k.security_id = x.security_id
WHERE abs(x.close_price - a.close_price) > 0.05 * a.close_price
  AND abs(b.close_price - x.close_price) > 0.05 * x.close_price
  AND abs(b.close_price - a.close_price) <= 0.05 * a.close_price
