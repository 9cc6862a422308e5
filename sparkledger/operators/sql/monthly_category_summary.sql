-- Per calendar month: total, count and mean per stored type and category.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
c AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, type, category,
         CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total_amount, count(*) AS n
  FROM l WHERE day IS NOT NULL
  GROUP BY ALL)
SELECT year, month, type, category, total_amount, CAST(n AS BIGINT) AS transaction_count,
       total_amount / n AS average_amount
FROM c
ORDER BY year, month, type, total_amount DESC, category
