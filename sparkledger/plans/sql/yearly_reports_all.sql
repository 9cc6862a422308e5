-- Every calendar year: totals with savings rate beside its ten largest expense categories.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
d AS (SELECT *, CAST(year(day) AS INTEGER) AS year FROM l WHERE day IS NOT NULL),
y AS (
  SELECT year,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM d GROUP BY year),
c AS (SELECT year, category, sum(CAST(amount AS DECIMAL(30, 6))) AS total_x FROM d WHERE type = 'expense' GROUP BY year, category),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_x DESC, category) AS rank FROM c)
SELECT y.year, CAST(r.rank AS INTEGER) AS rank, r.category, CAST(r.total_x AS DOUBLE) AS total,
       CASE WHEN r.total_x IS NULL THEN NULL
            WHEN y.e > 0 THEN CAST(r.total_x AS DOUBLE) / y.e * 100 ELSE 0 END AS pct_of_total,
       y.i AS income, y.e AS expenses, y.i - y.e AS net,
       CASE WHEN y.i > 0 THEN (y.i - y.e) / y.i * 100 ELSE 0 END AS savings_rate
FROM y LEFT JOIN (SELECT * FROM r WHERE rank <= 10) r ON r.year = y.year
