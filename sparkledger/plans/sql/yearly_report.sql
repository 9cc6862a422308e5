-- 2024 report: totals, active months and the ten largest expense categories, stacked.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
y AS (SELECT *, CAST(month(day) AS INTEGER) AS month FROM l
      WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e,
         count(*) AS n
  FROM y),
m AS (
  SELECT month,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM y GROUP BY month),
c AS (SELECT category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x FROM y WHERE type = 'expense' GROUP BY category),
cs AS (SELECT category, CAST(total_x AS DOUBLE) AS total, CAST(sum(total_x) OVER () AS DOUBLE) AS all_e FROM c),
r AS (SELECT row_number() OVER (ORDER BY total DESC, category) AS rank, * FROM cs)
SELECT 'totals' AS section, CAST(NULL AS INTEGER) AS month, CAST(NULL AS INTEGER) AS rank,
       CAST(NULL AS VARCHAR) AS category, i AS income, e AS expenses, i - e AS net,
       CASE WHEN i > 0 THEN (i - e) / i * 100 ELSE 0 END AS savings_rate,
       CAST(NULL AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS pct_of_total
FROM t WHERE n > 0
UNION ALL
SELECT 'month', month, NULL, NULL, i, e, i - e, NULL, NULL, NULL FROM m
UNION ALL
SELECT 'top_expenses', NULL, CAST(rank AS INTEGER), category, NULL, NULL, NULL, NULL, total,
       CASE WHEN all_e > 0 THEN total / all_e * 100 ELSE 0 END
FROM r WHERE rank <= 10
