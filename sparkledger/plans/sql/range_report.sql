-- 2024-03-01 .. 2024-04-01: totals and expense categories with shares, stacked.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
g AS (SELECT * FROM l WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-04-01'),
t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM g),
c AS (SELECT category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x FROM g WHERE type = 'expense' GROUP BY category),
cs AS (SELECT category, CAST(total_x AS DOUBLE) AS total, CAST(sum(total_x) OVER () AS DOUBLE) AS all_e FROM c)
SELECT 'totals' AS section, CAST(NULL AS VARCHAR) AS category, i AS total_income, e AS total_expenses,
       i - e AS net_savings, CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS pct_of_total
FROM t
UNION ALL
SELECT 'expense_categories', category, NULL, NULL, NULL, total,
       CASE WHEN all_e > 0 THEN total / all_e * 100 ELSE 0 END
FROM cs
