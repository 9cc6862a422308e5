-- The five expense categories with the largest all-time totals.
WITH c AS (
  SELECT category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total
  FROM ledger WHERE type = 'expense' GROUP BY category)
SELECT CAST(rank AS INTEGER) AS rank, category, total FROM (
  SELECT row_number() OVER (ORDER BY total DESC, category) AS rank, category, total FROM c)
WHERE rank <= 5
ORDER BY rank
