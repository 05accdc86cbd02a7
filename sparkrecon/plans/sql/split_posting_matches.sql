WITH t AS (SELECT DISTINCT txn_id, txn_date, account_id, security_id, amount FROM txns),
g AS (SELECT DISTINCT gl_id, entry_date, account_id, security_id, COALESCE(debit, 0) - COALESCE(credit, 0) AS net FROM gl_entries),
tied AS (SELECT t.*, g.gl_id, g.net FROM t JOIN g ON t.txn_date = g.entry_date AND t.account_id = g.account_id
         AND t.security_id IS NOT DISTINCT FROM g.security_id),
settled AS (SELECT txn_id, gl_id FROM tied WHERE amount = net),
loose AS (SELECT * FROM tied WHERE txn_id NOT IN (SELECT txn_id FROM settled) AND gl_id NOT IN (SELECT gl_id FROM settled)
          AND sign(net) = sign(amount) AND net <> 0),
pairs AS (SELECT a.txn_id, a.gl_id AS first_gl_id, b.gl_id AS second_gl_id, a.txn_date, a.account_id, a.security_id, a.amount
          FROM loose a JOIN loose b ON a.txn_id = b.txn_id AND a.gl_id < b.gl_id AND a.net + b.net = a.amount)
SELECT p.*, NOT EXISTS (
    SELECT 1 FROM pairs q WHERE (q.txn_id, q.first_gl_id, q.second_gl_id) <> (p.txn_id, p.first_gl_id, p.second_gl_id)
    AND (q.txn_id = p.txn_id OR q.first_gl_id IN (p.first_gl_id, p.second_gl_id) OR q.second_gl_id IN (p.first_gl_id, p.second_gl_id))
) AS certain
FROM pairs p
