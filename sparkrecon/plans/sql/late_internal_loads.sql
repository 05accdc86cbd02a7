WITH f AS (SELECT price_date, security_id, MIN(loaded_at) AS first_loaded_at
           FROM internal_prices GROUP BY price_date, security_id)
SELECT price_date, security_id, first_loaded_at,
       CAST(date_diff('minute', CAST(price_date AS TIMESTAMP) + INTERVAL 20 HOUR, first_loaded_at) AS BIGINT)
           AS minutes_late
FROM f
WHERE first_loaded_at > CAST(price_date AS TIMESTAMP) + INTERVAL 20 HOUR
