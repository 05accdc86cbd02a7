-- All days between a security's first and last price, each with the latest price quoted up to it.
WITH latest AS (
    SELECT DISTINCT price_date, security_id, close_price FROM internal_prices
    QUALIFY rank() OVER (PARTITION BY price_date, security_id ORDER BY loaded_at DESC) = 1
),
usable AS (
    SELECT DISTINCT price_date, security_id, close_price, 'VENDOR' AS source FROM vendor_prices WHERE close_price > 0
    UNION ALL
    SELECT price_date, security_id, close_price, 'INTERNAL' FROM latest l WHERE close_price > 0 AND NOT EXISTS (
        SELECT 1 FROM vendor_prices v WHERE v.price_date = l.price_date AND v.security_id = l.security_id AND v.close_price > 0)
),
days AS (SELECT price_date FROM vendor_prices UNION SELECT price_date FROM internal_prices),
spans AS (SELECT security_id, min(price_date) AS a, max(price_date) AS b FROM usable GROUP BY security_id),
grid AS (SELECT d.price_date, s.security_id FROM days d JOIN spans s ON d.price_date BETWEEN s.a AND s.b)
SELECT g.price_date, g.security_id, u.close_price,
       CASE WHEN u.price_date = g.price_date THEN u.source ELSE 'CARRIED' END, u.price_date
FROM grid g ASOF JOIN usable u ON u.security_id = g.security_id AND u.price_date <= g.price_date
