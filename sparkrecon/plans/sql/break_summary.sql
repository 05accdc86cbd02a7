WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns GROUP BY 1, 2),
     g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries GROUP BY 1, 2),
     m AS (SELECT COALESCE(t.d, g.d) AS recon_date,
                  ABS(COALESCE(t.t, 0) - COALESCE(g.g, 0)) AS b
           FROM t FULL OUTER JOIN g ON t.d = g.d AND t.account_id = g.account_id)
SELECT recon_date,
       COUNT(*) AS total_accounts,
       CAST(SUM(CASE WHEN b < 0.01 THEN 1 ELSE 0 END) AS BIGINT) AS reconciled,
       CAST(SUM(CASE WHEN b < 0.01 THEN 0 ELSE 1 END) AS BIGINT) AS breaks,
       CAST(SUM(CASE WHEN b < 0.01 THEN 0 ELSE b END) AS DECIMAL(24,2)) AS total_break_amount
FROM m
GROUP BY recon_date
