WITH m AS (SELECT month, month AS period,
                  SUM(budget_amount) AS tb, SUM(actual_amount) AS ta, SUM(actual_amount - budget_amount) AS tv
           FROM budget_vs_actuals GROUP BY month),
     l AS (SELECT *, tv - LAG(tv) OVER (ORDER BY period) AS chg,
                  CAST(tb * 100 AS HUGEINT) AS bb, CAST(tv * 100 AS HUGEINT) AS vv
           FROM m WHERE period IS NOT NULL)
SELECT month,
       CAST(tb AS DECIMAL(24,2)) AS total_budget, CAST(ta AS DECIMAL(24,2)) AS total_actual,
       CAST(tv AS DECIMAL(24,2)) AS variance,
       CASE WHEN bb <> 0 THEN
           CAST(CAST((CASE WHEN (vv < 0) <> (bb < 0) THEN -1 ELSE 1 END)
                     * ((2 * ABS(vv) * 1000 + ABS(bb)) // (2 * ABS(bb))) AS DECIMAL(20,0)) * 0.1
                AS DECIMAL(20,1)) END AS variance_pct,
       CAST(chg AS DECIMAL(24,2)) AS variance_change_vs_prior_month,
       CASE WHEN chg < 0 THEN 'Improving' WHEN chg > 0 THEN 'Worsening' ELSE 'Stable' END AS trend
FROM l
