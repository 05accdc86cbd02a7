WITH g AS (SELECT DISTINCT gl_id, entry_date, account_id, debit, credit, description
           FROM gl_entries WHERE security_id IS NULL),
m AS (SELECT gl_id, entry_date, account_id,
             CASE WHEN debit IS NULL AND credit IS NULL THEN NULL
                  ELSE CAST(COALESCE(debit, 0) - COALESCE(credit, 0) AS DECIMAL(24, 2)) END AS amount,
             CASE WHEN starts_with(description, 'Reversal of manual journal') THEN 'REVERSAL'
                  WHEN starts_with(description, 'Manual journal') THEN 'ADJUSTMENT'
                  WHEN description IS NULL THEN 'UNLABELLED' END AS kind,
             NULLIF(regexp_extract(description, '(?s)— (.*)$', 1), '') AS reason
      FROM g),
p1i AS (
    SELECT 1 AS side, gl_id, entry_date, account_id, amount FROM m WHERE kind = 'ADJUSTMENT'
    UNION ALL
    SELECT -1, gl_id, entry_date, account_id, -amount FROM m WHERE kind = 'REVERSAL'),
p1d AS (
    SELECT *, SUM(side) OVER (PARTITION BY account_id, amount ORDER BY gl_id) + IF(side < 0, 1, 0) AS depth
    FROM p1i WHERE account_id IS NOT NULL AND amount IS NOT NULL),
p1n AS (
    SELECT *, LAG(side) OVER w AS side0, LAG(gl_id) OVER w AS gl_id0, LAG(entry_date) OVER w AS entry_date0
    FROM p1d WINDOW w AS (PARTITION BY account_id, amount, depth ORDER BY gl_id)),
p1 AS (
    SELECT gl_id0 AS adj_gl_id, entry_date0 AS adj_date, gl_id AS rev_gl_id, entry_date AS rev_date
    FROM p1n WHERE side < 0 AND side0 > 0),
p2i AS (
    SELECT 1 AS side, gl_id, entry_date, account_id, amount FROM m WHERE kind = 'UNLABELLED'
    UNION ALL
    SELECT -1, gl_id, entry_date, account_id, -amount FROM m WHERE kind = 'REVERSAL' AND gl_id NOT IN (SELECT rev_gl_id FROM p1)),
p2d AS (
    SELECT *, SUM(side) OVER (PARTITION BY account_id, amount ORDER BY gl_id) + IF(side < 0, 1, 0) AS depth
    FROM p2i WHERE account_id IS NOT NULL AND amount IS NOT NULL),
p2n AS (
    SELECT *, LAG(side) OVER w AS side0, LAG(gl_id) OVER w AS gl_id0, LAG(entry_date) OVER w AS entry_date0
    FROM p2d WINDOW w AS (PARTITION BY account_id, amount, depth ORDER BY gl_id)),
p2 AS (
    SELECT gl_id0 AS adj_gl_id, entry_date0 AS adj_date, gl_id AS rev_gl_id, entry_date AS rev_date
    FROM p2n WHERE side < 0 AND side0 > 0),
p AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2)
SELECT a.gl_id, a.entry_date, a.account_id, a.amount, 'ADJUSTMENT' AS kind, a.reason,
       CASE WHEN p.rev_gl_id IS NULL THEN 'OPEN' ELSE 'REVERSED' END AS status,
       p.rev_gl_id AS paired_gl_id, p.rev_date AS paired_entry_date
FROM m a LEFT JOIN p ON a.gl_id = p.adj_gl_id
WHERE a.kind = 'ADJUSTMENT' OR (a.kind = 'UNLABELLED' AND p.adj_gl_id IS NOT NULL)
UNION ALL
SELECT r.gl_id, r.entry_date, r.account_id, r.amount, 'REVERSAL', r.reason,
       CASE WHEN p.adj_gl_id IS NULL THEN 'ORPHAN REVERSAL' ELSE 'REVERSES' END,
       p.adj_gl_id, p.adj_date
FROM m r LEFT JOIN p ON r.gl_id = p.rev_gl_id
WHERE r.kind = 'REVERSAL'
