-- Every month of every account, with balances summed afresh from all earlier days.
WITH t AS (SELECT DISTINCT txn_id, txn_date AS day, account_id, amount FROM txns),
g AS (SELECT DISTINCT gl_id, entry_date AS day, account_id, debit, credit FROM gl_entries),
days AS (
    SELECT day, account_id, sum(a) AS a, sum(d) AS d, sum(c) AS c FROM (
        SELECT day, account_id, coalesce(amount, 0) AS a, 0 AS d, 0 AS c FROM t
        UNION ALL SELECT day, account_id, 0, coalesce(debit, 0), coalesce(credit, 0) FROM g
    ) WHERE account_id IS NOT NULL GROUP BY ALL
),
ends AS (SELECT date_trunc('month', max(day)) AS last FROM (SELECT day FROM t UNION ALL SELECT day FROM g)),
months AS (
    SELECT account_id, CAST(unnest(generate_series(date_trunc('month', min(day)), (SELECT last FROM ends), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM days GROUP BY account_id
),
sums AS (
    SELECT m.month, m.account_id,
           coalesce(sum(d - c) FILTER (day < month), 0) AS opening,
           coalesce(sum(d) FILTER (day >= month), 0) AS debits, coalesce(sum(c) FILTER (day >= month), 0) AS credits,
           sum(a) AS booked, count(*) FILTER (day >= month AND a <> d - c) AS flagged
    FROM months m JOIN days USING (account_id) WHERE day < month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT month, account_id, opening, debits, credits, opening + debits - credits, booked, booked - opening - debits + credits, flagged
FROM sums
