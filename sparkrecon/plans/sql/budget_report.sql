WITH c AS (SELECT *, CAST(budget_amount * 100 AS HUGEINT) AS bb, CAST(actual_amount * 100 AS HUGEINT) AS aa
           FROM budget_vs_actuals)
SELECT month, department, category,
       budget_amount AS budget, actual_amount AS actual,
       CAST(actual_amount - budget_amount AS DECIMAL(15,2)) AS variance,
       CASE WHEN bb <> 0 THEN
           CAST(CAST((CASE WHEN (aa - bb < 0) <> (bb < 0) THEN -1 ELSE 1 END)
                     * ((2 * ABS(aa - bb) * 1000 + ABS(bb)) // (2 * ABS(bb))) AS DECIMAL(20,0)) * 0.1
                AS DECIMAL(20,1)) END AS variance_pct,
       CASE WHEN actual_amount <= budget_amount THEN 'Favorable' ELSE 'Unfavorable' END AS type,
       CASE WHEN bb <> 0 AND ABS(aa - bb) * 100 > 15 * ABS(bb) THEN 'MATERIAL'
            WHEN bb <> 0 AND ABS(aa - bb) * 100 > 5 * ABS(bb) THEN 'NOTABLE'
            ELSE 'OK' END AS materiality
FROM c
