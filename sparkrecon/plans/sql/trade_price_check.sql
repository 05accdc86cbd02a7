-- Whole numbers of ten-thousandths and cents, so that nothing is divided but the rounded percent.
WITH t AS (
    SELECT DISTINCT txn_id, txn_date, account_id, security_id, price, quantity, amount FROM txns
    WHERE upper(trim(txn_type)) IN ('BUY', 'SELL')
),
v AS (SELECT DISTINCT price_date, security_id, close_price FROM vendor_prices),
n AS (
    SELECT t.*, v.close_price, CAST(t.price * 10000 AS HUGEINT) AS p, CAST(v.close_price * 10000 AS HUGEINT) AS c
    FROM t LEFT JOIN v ON v.price_date = t.txn_date AND v.security_id = t.security_id
),
d AS (
    SELECT *, CASE WHEN c > 0 THEN sign(p - c) * ((2000000 * abs(p - c) + c) // (2 * c)) END AS pct,
           abs(CAST(amount * 10000 AS HUGEINT)) - abs(quantity * p) AS off
    FROM n
)
SELECT txn_id, txn_date, account_id, security_id, price, close_price, CAST(pct AS DECIMAL(24, 0)) * 0.0001,
       CASE WHEN abs(pct) > 100000 THEN 'CRITICAL' WHEN abs(pct) > 50000 THEN 'HIGH' WHEN abs(pct) > 10000 THEN 'MEDIUM' ELSE 'OK' END,
       CAST(off AS DECIMAL(34, 0)) * 0.0001
FROM d WHERE abs(pct) > 10000 OR abs(off) >= 100
