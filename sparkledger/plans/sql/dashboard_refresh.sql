-- Dashboard sections: stats, the ten latest entries, the expense breakdown, stacked.
WITH t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e,
         count(*) AS n
  FROM ledger),
r AS (
  SELECT row_number() OVER (ORDER BY created_at DESC, transaction_id DESC) AS rank, * FROM ledger),
c AS (
  SELECT category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS amount
  FROM ledger WHERE type = 'expense' GROUP BY category),
cr AS (SELECT row_number() OVER (ORDER BY amount DESC, category) AS rank, * FROM c)
SELECT 'stats' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS id,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS DOUBLE) AS amount, CAST(NULL AS VARCHAR) AS description,
       i AS total_income, e AS total_expenses, i - e AS balance, CAST(n AS BIGINT) AS transaction_count
FROM t
UNION ALL
SELECT 'recent', CAST(rank AS INTEGER), transaction_id, category, amount, coalesce(description, ''),
       NULL, NULL, NULL, NULL
FROM r WHERE rank <= 10
UNION ALL
SELECT 'breakdown', CAST(rank AS INTEGER), NULL, category, amount, NULL, NULL, NULL, NULL, NULL FROM cr
