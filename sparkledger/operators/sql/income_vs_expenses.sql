-- Income, Expenses and Net Savings as three points.
WITH t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM ledger)
SELECT 'Income' AS label, i AS amount FROM t
UNION ALL SELECT 'Expenses', e FROM t
UNION ALL SELECT 'Net Savings', i - e FROM t
