-- Income, expenses and savings per active month of 2024.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
m AS (
  SELECT CAST(month(day) AS INTEGER) AS month,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS income,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS expenses
  FROM l WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1)
SELECT 2024 AS year, month, monthname(make_date(2024, month, 1)) AS month_name,
       income, expenses, income - expenses AS savings
FROM m ORDER BY month
