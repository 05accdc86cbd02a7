WITH m AS (SELECT month, department, SUM(budget_amount) AS mb, SUM(actual_amount) AS ma
           FROM budget_vs_actuals GROUP BY month, department),
     r AS (SELECT *,
                  SUM(mb) OVER (PARTITION BY department ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yb,
                  SUM(ma) OVER (PARTITION BY department ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ya
           FROM m)
SELECT month, department,
       CAST(mb AS DECIMAL(24,2)) AS monthly_budget, CAST(ma AS DECIMAL(24,2)) AS monthly_actual,
       CAST(yb AS DECIMAL(24,2)) AS ytd_budget, CAST(ya AS DECIMAL(24,2)) AS ytd_actual,
       CAST(ya - yb AS DECIMAL(24,2)) AS ytd_variance
FROM r
