WITH s AS (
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
)
SELECT *,
       CASE WHEN upper(month) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(month) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(month) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(month) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(month) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(month) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(month) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(month) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS month_fill,
       CASE WHEN upper(department) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(department) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(department) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(department) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(department) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(department) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(department) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(department) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS department_fill,
       CASE WHEN upper(category) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(category) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(category) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(category) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(category) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(category) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(category) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(category) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS category_fill,
       CASE WHEN upper(type) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(type) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(type) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(type) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(type) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(type) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(type) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(type) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS type_fill,
       CASE WHEN upper(materiality) LIKE '%CRITICAL%' THEN 'FF0000' WHEN upper(materiality) LIKE '%MISSING PRICE%' THEN 'FF6600' WHEN upper(materiality) LIKE '%HIGH%' THEN 'FF9900' WHEN upper(materiality) LIKE '%MEDIUM%' THEN 'FFFF00' WHEN upper(materiality) LIKE '%CRITICAL BREAK%' THEN 'FF0000' WHEN upper(materiality) LIKE '%BREAK%' THEN 'FF9900' WHEN upper(materiality) LIKE '%MATERIAL%' THEN 'FF6600' WHEN upper(materiality) LIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS materiality_fill
FROM s
