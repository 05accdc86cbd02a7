WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns GROUP BY 1, 2),
     g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries GROUP BY 1, 2),
     r AS (SELECT COALESCE(t.d, g.d) AS recon_date,
                  COALESCE(t.account_id, g.account_id) AS account_id,
                  COALESCE(t.t, 0) - COALESCE(g.g, 0) AS break_amount
           FROM t FULL OUTER JOIN g ON t.d = g.d AND t.account_id = g.account_id)
SELECT recon_date, account_id,
       CAST(break_amount AS DECIMAL(24,2)) AS break_amount,
       CAST(SUM(break_amount) OVER (PARTITION BY account_id ORDER BY recon_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2))
           AS cumulative_break
FROM r
WHERE account_id IS NOT NULL
