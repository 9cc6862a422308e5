-- Each category's share of its own type's all-time total, with a label.
WITH c AS (
  SELECT type, category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x
  FROM ledger WHERE type IN ('income', 'expense')
  GROUP BY type, category),
s AS (
  SELECT *, CAST(sum(total_x) OVER (PARTITION BY type) AS DOUBLE) AS type_total FROM c),
p AS (
  SELECT type, category, CAST(total_x AS DOUBLE) AS total,
         CASE WHEN type_total > 0 THEN CAST(total_x AS DOUBLE) / type_total * 100 ELSE 0 END AS pct_of_total
  FROM s)
SELECT type, category, total, pct_of_total,
       CAST(CAST(round_even(CAST(pct_of_total AS DECIMAL(30, 6)), 1) AS DECIMAL(32, 1)) AS VARCHAR) || '%' AS pct_label
FROM p
