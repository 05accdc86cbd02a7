WITH opened AS (SELECT MIN(statement_date) AS d FROM custody_positions),
moves AS (
    SELECT account_id, security_id, NULL::DATE AS txn_date, -1 AS txn_id, 'OPENING' AS kind, SUM(quantity) AS units, NULL AS price
    FROM (SELECT DISTINCT * FROM custody_positions), opened WHERE statement_date = d GROUP BY ALL
    UNION ALL
    SELECT account_id, security_id, txn_date, txn_id, upper(trim(txn_type)),
           ABS(quantity) * CASE upper(trim(txn_type)) WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 WHEN 'TRANSFER' THEN sign(amount) END, price
    FROM (SELECT DISTINCT * FROM txns), opened WHERE txn_date > d),
spans AS (SELECT *, units > 0 AS enters, SUM(ABS(units)) OVER (PARTITION BY account_id, security_id, units > 0
                 ORDER BY txn_date NULLS FIRST, txn_id) AS hi FROM moves WHERE units <> 0 AND account_id IS NOT NULL AND security_id IS NOT NULL),
shared AS (SELECT s.txn_id, LEAST(s.hi, b.hi) - GREATEST(s.hi + s.units, b.hi - b.units) AS n, b.price
           FROM spans s JOIN spans b ON s.account_id = b.account_id AND s.security_id = b.security_id
           WHERE s.kind = 'SELL' AND b.kind = 'BUY' AND b.price IS NOT NULL AND b.hi > s.hi + s.units AND b.hi - b.units < s.hi),
costs AS (SELECT txn_id, SUM(n) AS n, SUM(n * price) AS cost FROM shared GROUP BY txn_id)
SELECT txn_id, txn_date, account_id, security_id, CAST(-units AS BIGINT) AS units, CAST(COALESCE(n, 0) AS BIGINT) AS costed_units,
       CAST(COALESCE(cost, 0) AS DECIMAL(38,4)) AS cost, CAST(COALESCE(n, 0) * price - COALESCE(cost, 0) AS DECIMAL(38,4)) AS gain
FROM spans LEFT JOIN costs USING (txn_id) WHERE kind = 'SELL'
