WITH v AS (SELECT month, department, category, budget_amount, actual_amount, COUNT(*) AS n
           FROM budget_vs_actuals GROUP BY ALL)
SELECT month, department, category, CAST(SUM(n) AS BIGINT) AS lines, COUNT(*) AS versions
FROM v GROUP BY month, department, category HAVING SUM(n) > 1
