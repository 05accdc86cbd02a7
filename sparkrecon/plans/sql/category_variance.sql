WITH s AS (SELECT category,
                  SUM(budget_amount) AS tb, SUM(actual_amount) AS ta, SUM(actual_amount - budget_amount) AS tv,
                  COUNT(DISTINCT department) AS departments_affected,
                  CAST(SUM(CASE WHEN actual_amount > budget_amount * 1.10 THEN 1 ELSE 0 END) AS BIGINT)
                      AS instances_over_10pct
           FROM budget_vs_actuals GROUP BY category),
     c AS (SELECT *, CAST(tb * 100 AS HUGEINT) AS bb, CAST(tv * 100 AS HUGEINT) AS vv FROM s)
SELECT category,
       CAST(tb AS DECIMAL(24,2)) AS total_budget, CAST(ta AS DECIMAL(24,2)) AS total_actual,
       CAST(tv AS DECIMAL(24,2)) AS total_variance,
       CASE WHEN bb <> 0 THEN
           CAST(CAST((CASE WHEN (vv < 0) <> (bb < 0) THEN -1 ELSE 1 END)
                     * ((2 * ABS(vv) * 1000 + ABS(bb)) // (2 * ABS(bb))) AS DECIMAL(20,0)) * 0.1
                AS DECIMAL(20,1)) END AS variance_pct,
       departments_affected, instances_over_10pct
FROM c
