-- Income and expenses per day, with the balance at the end of the day.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
d AS (
  SELECT day,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS income,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS expenses
  FROM l WHERE day IS NOT NULL AND type IN ('income', 'expense') GROUP BY day)
SELECT day, income, expenses, sum(income) OVER w - sum(expenses) OVER w AS balance
FROM d WINDOW w AS (ORDER BY day) ORDER BY day
