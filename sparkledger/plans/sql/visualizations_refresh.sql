-- Visualizations sections: totals, expense ranking, its top five and the months of 2025.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM l),
c AS (SELECT category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total FROM l WHERE type = 'expense' GROUP BY category),
cr AS (SELECT row_number() OVER (ORDER BY total DESC, category) AS rank, * FROM c),
m AS (
  SELECT CAST(month(day) AS INTEGER) AS month,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM l WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT 'totals' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS DOUBLE) AS total,
       i AS income, e AS expenses, i - e AS net,
       CASE WHEN i > 0 THEN (i - e) / i * 100 ELSE 0 END AS savings_rate
FROM t
UNION ALL SELECT 'breakdown', CAST(rank AS INTEGER), NULL, category, total, NULL, NULL, NULL, NULL FROM cr
UNION ALL SELECT 'top5', CAST(rank AS INTEGER), NULL, category, total, NULL, NULL, NULL, NULL FROM cr WHERE rank <= 5
UNION ALL SELECT 'months', NULL, month, NULL, NULL, i, e, i - e, NULL FROM m
