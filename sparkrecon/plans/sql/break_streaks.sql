WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns GROUP BY 1, 2),
     g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries GROUP BY 1, 2),
     r AS (SELECT COALESCE(t.d, g.d) AS recon_date,
                  COALESCE(t.account_id, g.account_id) AS account_id,
                  COALESCE(t.t, 0) - COALESCE(g.g, 0) AS b,
                  t.t IS NOT NULL AND g.g IS NOT NULL
                      AND ABS(COALESCE(t.t, 0) - COALESCE(g.g, 0)) >= 0.01 AS is_break
           FROM t FULL OUTER JOIN g ON t.d = g.d AND t.account_id = g.account_id),
     n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY recon_date)
                     - ROW_NUMBER() OVER (PARTITION BY account_id, is_break ORDER BY recon_date) AS grp
           FROM r WHERE account_id IS NOT NULL)
SELECT account_id, MIN(recon_date) AS start_date, MAX(recon_date) AS end_date,
       COUNT(*) AS days, CAST(SUM(b) AS DECIMAL(24,2)) AS total_break
FROM n WHERE is_break
GROUP BY account_id, grp
