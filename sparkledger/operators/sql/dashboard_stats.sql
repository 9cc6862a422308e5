-- All-time income, expenses, balance and row count.
WITH t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e,
         count(*) AS n
  FROM ledger)
SELECT i AS total_income, e AS total_expenses, i - e AS balance, CAST(n AS BIGINT) AS transaction_count FROM t
