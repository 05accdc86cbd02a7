WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM (SELECT DISTINCT * FROM txns) WHERE account_id IS NOT NULL GROUP BY ALL),
g AS (SELECT entry_date AS d, account_id, SUM(COALESCE(debit, 0) - COALESCE(credit, 0)) AS g
      FROM (SELECT DISTINCT * FROM gl_entries) WHERE account_id IS NOT NULL GROUP BY ALL),
known AS (SELECT DISTINCT account_id FROM txns WHERE account_id IS NOT NULL),
gaps AS (SELECT d, account_id, COALESCE(t, 0) - COALESCE(g, 0) AS gap, account_id IN (FROM known) AS is_known FROM t FULL JOIN g USING (d, account_id))
SELECT p.d AS recon_date, p.account_id AS posted_account, i.account_id AS intended_account, CAST(-p.gap AS DECIMAL(24,2)) AS amount
FROM gaps p JOIN gaps i ON p.d = i.d AND p.gap + i.gap = 0 AND p.gap <> 0 AND NOT p.is_known AND i.is_known
WHERE levenshtein(lower(trim(p.account_id)), lower(trim(i.account_id))) <= 1
