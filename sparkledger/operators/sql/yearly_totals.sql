-- Each calendar year's totals and savings rate.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
y AS (
  SELECT CAST(year(day) AS INTEGER) AS year,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM l WHERE day IS NOT NULL GROUP BY 1)
SELECT year, i AS total_income, e AS total_expenses, i - e AS net_savings,
       CASE WHEN i > 0 THEN (i - e) / i * 100 ELSE 0 END AS savings_rate
FROM y ORDER BY year
