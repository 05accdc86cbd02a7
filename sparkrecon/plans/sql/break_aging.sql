WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns GROUP BY 1, 2),
     g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries GROUP BY 1, 2)
SELECT t.d AS recon_date, t.account_id,
       CAST(t.t AS DECIMAL(24,2)) AS txn_net_flow,
       CAST(g.g AS DECIMAL(24,2)) AS gl_net_flow,
       CAST(t.t - g.g AS DECIMAL(24,2)) AS break_amount,
       CAST(DATE '2025-12-31' - t.d AS INTEGER) AS days_outstanding,
       CASE WHEN DATE '2025-12-31' - t.d > 5 THEN 'AGED — ESCALATE'
            WHEN DATE '2025-12-31' - t.d > 2 THEN 'AGING — PRIORITY'
            ELSE 'RECENT' END AS aging_status
FROM t JOIN g ON t.d = g.d AND t.account_id = g.account_id
WHERE t.t IS NOT NULL AND g.g IS NOT NULL AND ABS(t.t - g.g) > 0.01
