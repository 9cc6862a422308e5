-- The ten largest expense categories of 2024 with their share of its expenses.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
c AS (
  SELECT category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x
  FROM l WHERE type = 'expense' AND day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY category),
s AS (SELECT category, CAST(total_x AS DOUBLE) AS total,
             CAST(sum(total_x) OVER () AS DOUBLE) AS year_total FROM c),
r AS (SELECT row_number() OVER (ORDER BY total DESC, category) AS rank, * FROM s)
SELECT CAST(rank AS INTEGER) AS rank, category, total,
       CASE WHEN year_total > 0 THEN total / year_total * 100 ELSE 0 END AS pct_of_total
FROM r WHERE rank <= 10 ORDER BY rank
