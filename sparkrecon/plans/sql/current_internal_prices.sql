SELECT price_date, security_id, close_price, loaded_at
FROM internal_prices
QUALIFY ROW_NUMBER() OVER (PARTITION BY price_date, security_id ORDER BY loaded_at DESC) = 1
