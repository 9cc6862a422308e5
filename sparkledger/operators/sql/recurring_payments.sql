-- Runs of three or more payments at weekly or monthly gaps, one of which may be missed in between.
WITH p AS (
  SELECT category, description, day, sum(CAST(amount AS DECIMAL(30, 6))) AS paid
  FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
  WHERE type = 'expense' AND day IS NOT NULL AND regexp_matches(description, '[^\s\p{Z}\x{85}\x0B\x1C-\x1F]')
  GROUP BY ALL),
g AS (
  SELECT *, lag(day) OVER w AS day_before, lag(paid) OVER w AS paid_before, day - lag(day) OVER w AS gap
  FROM p WINDOW w AS (PARTITION BY category, description ORDER BY day)),
r AS (
  SELECT *, CASE WHEN gap BETWEEN 5 AND 9 OR gap BETWEEN 12 AND 16 THEN 'weekly'
                 WHEN gap BETWEEN 26 AND 33 OR gap BETWEEN 57 AND 64 THEN 'monthly' END AS rhythm,
         CAST(gap BETWEEN 12 AND 16 OR gap BETWEEN 57 AND 64 AS INT) AS missed FROM g),
s AS (
  SELECT *, row_number() OVER (PARTITION BY category, description ORDER BY day)
          - row_number() OVER (PARTITION BY category, description, rhythm ORDER BY day) AS series FROM r)
SELECT category, description, rhythm, min(day_before) AS first_day, max(day) AS last_day,
       count(*) + 1 AS payment_count, CAST(sum(missed) AS BIGINT) AS missed_count,
       CAST(sum(paid) + arg_min(paid_before, day) AS DOUBLE) / (count(*) + 1) AS average_amount
FROM s WHERE rhythm IS NOT NULL GROUP BY category, description, rhythm, series HAVING count(*) >= 2
