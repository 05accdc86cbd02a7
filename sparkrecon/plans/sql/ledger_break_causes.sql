-- Rows are numbered within their id, and postings within their likes, to tell the first from the others.
WITH t AS (SELECT txn_date AS day, account_id, amount, row_number() OVER (PARTITION BY txn_id) AS copy FROM txns),
g AS (
    SELECT gl_id, entry_date AS day, account_id, security_id, coalesce(debit, 0) - coalesce(credit, 0) AS net,
           coalesce(regexp_matches(description, '^(Manual|Reversal of manual) journal'), false) AS manual,
           row_number() OVER (PARTITION BY gl_id) AS copy
    FROM gl_entries
),
likes AS (SELECT *, row_number() OVER (PARTITION BY day, account_id, security_id, net, manual ORDER BY gl_id) AS nth FROM g WHERE copy = 1),
flows AS (
    SELECT day, account_id, sum(a) AS a, sum(d) - sum(c) AS g, count(*) FILTER (side = 't') AS nt FROM (
        SELECT 't' AS side, txn_date AS day, account_id, amount AS a, NULL AS d, NULL AS c FROM txns
        UNION ALL SELECT 'g', entry_date, account_id, NULL, debit, credit FROM gl_entries)
    GROUP BY ALL
),
parts AS (
    SELECT f.day, f.account_id, f.a - f.g AS brk,
           coalesce((SELECT sum(amount) FROM t WHERE t.day = f.day AND t.account_id = f.account_id AND copy > 1), 0) AS p1,
           coalesce((SELECT -sum(net) FROM g WHERE g.day = f.day AND g.account_id = f.account_id AND copy > 1), 0) AS p2,
           coalesce((SELECT -sum(net) FROM likes l WHERE l.day = f.day AND l.account_id = f.account_id AND manual), 0) AS p3,
           coalesce((SELECT -sum(net) FROM likes l WHERE l.day = f.day AND l.account_id = f.account_id AND NOT manual AND nth > 1), 0) AS p4
    FROM flows f WHERE f.account_id IS NOT NULL AND abs(f.a - f.g) >= 0.01
)
SELECT day, account_id, brk, p1, p2, p3, p4, brk - p1 - p2 - p3 - p4 FROM parts
