-- The latest load before sign-off and the latest of all, each graded against the vendor's price.
WITH v AS (SELECT DISTINCT price_date, security_id, close_price AS vendor FROM vendor_prices),
early AS (SELECT price_date, security_id, arg_max_null(close_price, loaded_at) AS price FROM internal_prices
          WHERE loaded_at <= price_date + INTERVAL 20 HOUR GROUP BY ALL),
late AS (SELECT price_date, security_id, arg_max_null(close_price, loaded_at) AS price FROM internal_prices GROUP BY ALL),
graded AS (
    SELECT v.*, early.price AS p1, late.price AS p2, [early.price, late.price] AS prices
    FROM v LEFT JOIN early USING (price_date, security_id) LEFT JOIN late USING (price_date, security_id)
),
labels AS (
    SELECT *, list_transform(prices, lambda p: CASE WHEN p IS NULL THEN 'MISSING PRICE' WHEN vendor IS NULL OR vendor = 0 THEN 'OK'
        WHEN abs(p - vendor) * 100 >= 10.00005 * abs(vendor) THEN 'CRITICAL'
        WHEN abs(p - vendor) * 100 >= 5.00005 * abs(vendor) THEN 'HIGH'
        WHEN abs(p - vendor) * 100 >= 1.00005 * abs(vendor) THEN 'MEDIUM' ELSE 'OK' END) AS grades FROM graded
)
SELECT price_date, security_id, vendor, p1, p2, grades[1], grades[2] FROM labels WHERE grades[1] <> grades[2]
