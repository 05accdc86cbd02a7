-- Every holding at every statement after the opening; a difference is traced back to the statement after the last agreement.
WITH opening AS (SELECT min(statement_date) AS day FROM custody_positions),
lines AS (SELECT DISTINCT * FROM custody_positions WHERE account_id IS NOT NULL AND security_id IS NOT NULL),
moves AS (
    SELECT account_id, security_id, statement_date AS day, coalesce(quantity, 0) AS units
    FROM lines WHERE statement_date = (SELECT day FROM opening)
    UNION ALL
    SELECT account_id, security_id, txn_date,
           coalesce(abs(quantity), 0) * CASE upper(trim(txn_type)) WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1
                                        WHEN 'TRANSFER' THEN coalesce(sign(amount), 0) ELSE 0 END
    FROM (SELECT DISTINCT * FROM txns)
    WHERE txn_date > (SELECT day FROM opening) AND account_id IS NOT NULL AND security_id IS NOT NULL
),
statements AS (SELECT DISTINCT statement_date FROM custody_positions WHERE statement_date > (SELECT day FROM opening)),
holdings AS (SELECT account_id, security_id FROM moves UNION SELECT account_id, security_id FROM lines),
booked AS (
    SELECT s.statement_date, m.account_id, m.security_id, sum(m.units) AS units
    FROM statements s JOIN moves m ON m.day <= s.statement_date GROUP BY ALL
),
stated AS (SELECT statement_date, account_id, security_id, sum(quantity) AS units FROM lines GROUP BY ALL),
grid AS (
    SELECT s.statement_date, h.account_id, h.security_id,
           CAST(coalesce(b.units, 0) AS BIGINT) AS booked, CAST(coalesce(c.units, 0) AS BIGINT) AS stated
    FROM statements s CROSS JOIN holdings h
    LEFT JOIN booked b USING (statement_date, account_id, security_id)
    LEFT JOIN stated c USING (statement_date, account_id, security_id)
)
SELECT g.statement_date, g.account_id, g.security_id, g.booked, g.stated, g.booked - g.stated,
       CASE WHEN g.booked = g.stated THEN 'RECONCILED' ELSE 'BREAK' END,
       CASE WHEN g.booked <> g.stated THEN (
           SELECT min(s.statement_date) FROM statements s
           WHERE s.statement_date <= g.statement_date AND s.statement_date > coalesce((
               SELECT max(p.statement_date) FROM grid p
               WHERE p.account_id = g.account_id AND p.security_id = g.security_id
                 AND p.statement_date < g.statement_date AND p.booked = p.stated), DATE '0001-01-01')) END
FROM grid g WHERE g.booked <> 0 OR g.stated <> 0
