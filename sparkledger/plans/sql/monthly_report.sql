-- March 2024 report: per known type and category total, count and share, with month figures.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
c AS (
  SELECT type, category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x, count(*) AS n
  FROM l WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND type IN ('income', 'expense')
  GROUP BY type, category),
s AS (
  SELECT *, CAST(sum(total_x) OVER (PARTITION BY type) AS DOUBLE) AS type_total,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN total_x END) OVER () AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN total_x END) OVER () AS DOUBLE), 0) AS e
  FROM c)
SELECT 2024 AS year, 3 AS month, type, category, CAST(total_x AS DOUBLE) AS total,
       CAST(n AS BIGINT) AS transaction_count,
       CASE WHEN type_total > 0 THEN CAST(total_x AS DOUBLE) / type_total * 100 ELSE 0 END AS pct_of_total,
       i AS total_income, e AS total_expenses, i - e AS net_savings,
       CASE WHEN i > 0 THEN (i - e) / i * 100 ELSE 0 END AS savings_rate
FROM s
