-- Count, sum, mean, largest and smallest amount per category, any type.
WITH c AS (
  SELECT category, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total,
         max(amount) AS hi, min(amount) AS lo
  FROM ledger GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS transaction_count, total AS total_amount,
       total / n AS average_amount, hi AS max_amount, lo AS min_amount
FROM c
