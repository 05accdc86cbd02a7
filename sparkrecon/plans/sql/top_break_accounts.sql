WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns GROUP BY 1, 2),
     g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries GROUP BY 1, 2),
     r AS (SELECT COALESCE(t.account_id, g.account_id) AS account_id,
                  COALESCE(t.t, 0) - COALESCE(g.g, 0) AS b,
                  t.t IS NOT NULL AND g.g IS NOT NULL
                      AND ABS(COALESCE(t.t, 0) - COALESCE(g.g, 0)) >= 0.01 AS is_break
           FROM t FULL OUTER JOIN g ON t.d = g.d AND t.account_id = g.account_id),
     a AS (SELECT account_id, SUM(ABS(b)) AS total_abs_break,
                  CAST(SUM(CASE WHEN is_break THEN 1 ELSE 0 END) AS BIGINT) AS break_days
           FROM r WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_abs_break DESC, account_id) AS INTEGER) AS rank,
       account_id, CAST(total_abs_break AS DECIMAL(24,2)) AS total_abs_break, break_days
FROM a
ORDER BY total_abs_break DESC, account_id
LIMIT 20
