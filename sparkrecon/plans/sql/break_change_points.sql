WITH t AS (SELECT txn_date AS d, account_id, SUM(amount) AS t FROM txns WHERE account_id IS NOT NULL GROUP BY ALL),
g AS (SELECT entry_date AS d, account_id, SUM(debit) - SUM(credit) AS g FROM gl_entries WHERE account_id IS NOT NULL GROUP BY ALL),
r AS (SELECT account_id, d, CAST(t IS NOT NULL AND g IS NOT NULL AND ABS(t - g) >= 0.01 AS BIGINT) AS broken FROM t FULL JOIN g USING (d, account_id)),
per AS (SELECT account_id, list(struct_pack(d := d, broken := broken) ORDER BY d) AS days FROM r GROUP BY account_id),
cuts AS (SELECT account_id, days, k, len(days) AS n, list_sum(list_transform(days, lambda x: x.broken)) AS b,
                list_sum(list_transform(days[:k], lambda x: x.broken)) AS before
         FROM per, unnest(range(1, len(days))) AS u(k)),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY k * b - before * n DESC, k) AS place FROM cuts)
SELECT account_id, days[k + 1].d AS change_date, k AS rows_before, CAST(before AS BIGINT) AS broken_before,
       n - k AS rows_after, CAST(b - before AS BIGINT) AS broken_after
FROM best WHERE place = 1 AND k * b > before * n
