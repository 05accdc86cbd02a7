WITH v AS (SELECT price_date, security_id, MAX(close_price) AS vendor_price
           FROM vendor_prices GROUP BY price_date, security_id),
     i AS (SELECT price_date, security_id, close_price AS internal_price FROM internal_prices
           QUALIFY ROW_NUMBER() OVER (PARTITION BY price_date, security_id ORDER BY loaded_at DESC) = 1),
     j AS (SELECT v.price_date, v.security_id, i.internal_price, v.vendor_price,
                  LAG(i.internal_price) OVER w AS prev_i,
                  LAG(v.vendor_price) OVER w AS prev_vendor_price
           FROM v JOIN i ON v.price_date = i.price_date AND v.security_id = i.security_id
           WINDOW w AS (PARTITION BY v.security_id ORDER BY v.price_date)),
     s AS (SELECT *, COALESCE(internal_price = prev_i AND vendor_price <> prev_vendor_price, FALSE) AS stale
           FROM j),
     r AS (SELECT *, SUM(CASE WHEN stale THEN 0 ELSE 1 END)
                     OVER (PARTITION BY security_id ORDER BY price_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
           FROM s)
SELECT price_date, security_id, internal_price, vendor_price, prev_vendor_price,
       ROW_NUMBER() OVER (PARTITION BY security_id, grp ORDER BY price_date) AS stale_days
FROM r WHERE stale
