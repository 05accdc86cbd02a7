-- Every line stands once at each of the eight levels, with the columns summed over blanked out.
WITH levels AS (
    SELECT list_filter([CASE WHEN m THEN 'month' END, CASE WHEN d THEN 'department' END, CASE WHEN c THEN 'category' END], lambda x: x IS NOT NULL) AS over
    FROM (VALUES (true), (false)) a(m), (VALUES (true), (false)) b(d), (VALUES (true), (false)) e(c)
),
sums AS (
    SELECT over,
           CASE WHEN NOT list_contains(over, 'month') THEN month END AS m,
           CASE WHEN NOT list_contains(over, 'department') THEN department END AS d,
           CASE WHEN NOT list_contains(over, 'category') THEN category END AS c,
           count(*) AS n, sum(budget_amount) AS b, sum(actual_amount) AS a, sum(actual_amount - budget_amount) AS v
    FROM budget_vs_actuals, levels GROUP BY ALL
),
cents AS (SELECT *, CAST(b * 100 AS HUGEINT) AS bc, CAST(v * 100 AS HUGEINT) AS vc FROM sums)
SELECT over, m, d, c, n, b, a, v,
       CASE WHEN bc <> 0 THEN CAST(sign(vc) * sign(bc) * ((2000 * abs(vc) + abs(bc)) // (2 * abs(bc))) AS DECIMAL(20, 0)) * 0.1 END
FROM cents
