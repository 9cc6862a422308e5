-- Income, expenses and net savings of calendar 2024.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS total_income,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS total_expenses
  FROM l WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT total_income, total_expenses, total_income - total_expenses AS net_savings FROM t
