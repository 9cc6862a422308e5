-- All-time totals with the savings rate.
WITH t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM ledger)
SELECT i AS total_income, e AS total_expenses, i - e AS net_savings,
       CASE WHEN i > 0 THEN (i - e) / i * 100 ELSE 0 END AS savings_rate
FROM t
