WITH lines AS (SELECT DISTINCT * FROM budget_vs_actuals)
SELECT month, department, category, budget_amount,
       CASE WHEN budget_amount <> 0 THEN budget_amount * (
           SELECT CAST(SUM(actual_amount * budget_amount) AS DOUBLE) / NULLIF(CAST(SUM(budget_amount * budget_amount) AS DOUBLE), 0)
           FROM lines b WHERE b.category = u.category AND actual_amount IS NOT NULL) END AS estimated_actual
FROM lines u
WHERE actual_amount IS NULL AND NOT EXISTS (SELECT 1 FROM lines b WHERE b.actual_amount IS NOT NULL
    AND (b.month, b.department, b.category) = (u.month, u.department, u.category))
