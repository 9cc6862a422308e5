-- Income and expenses for all twelve months of 2025, zero-filled.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
m AS (
  SELECT CAST(month(day) AS INTEGER) AS month,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS income,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS expenses
  FROM l WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1),
cal AS (SELECT CAST(generate_series AS INTEGER) AS month FROM generate_series(1, 12))
SELECT 2025 AS year, cal.month, strftime(make_date(2025, cal.month, 1), '%b') AS month_name,
       coalesce(m.income, 0) AS income, coalesce(m.expenses, 0) AS expenses
FROM cal LEFT JOIN m USING (month)
WHERE EXISTS (SELECT 1 FROM m)
ORDER BY cal.month
