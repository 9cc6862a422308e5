-- The monthly reports of all ledger and booked rows that nobody asked to delete.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM (SELECT transaction_id, date, type, category, amount FROM ledger UNION ALL SELECT transaction_id, date, type, category, amount FROM booked)
  WHERE type IN ('income', 'expense') AND transaction_id NOT IN (SELECT transaction_id FROM removals WHERE transaction_id IS NOT NULL)),
c AS (
  SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, type, category,
         sum(CAST(amount AS DECIMAL(30, 6))) AS total, count(*) AS transaction_count
  FROM l WHERE day IS NOT NULL GROUP BY ALL),
m AS (
  SELECT *, coalesce(sum(total) FILTER (type = 'income') OVER w, 0) AS i, coalesce(sum(total) FILTER (type = 'expense') OVER w, 0) AS e
  FROM c WINDOW w AS (PARTITION BY year, month)),
d AS (
  SELECT * REPLACE (CAST(total AS DOUBLE) AS total), CAST(i AS DOUBLE) AS total_income, CAST(e AS DOUBLE) AS total_expenses FROM m)
SELECT year, month, type, category, total, transaction_count,
       CASE WHEN CASE type WHEN 'income' THEN total_income ELSE total_expenses END > 0
            THEN total / CASE type WHEN 'income' THEN total_income ELSE total_expenses END * 100 ELSE 0 END AS pct_of_total,
       total_income, total_expenses, total_income - total_expenses AS net_savings,
       CASE WHEN total_income > 0 THEN (total_income - total_expenses) / total_income * 100 ELSE 0 END AS savings_rate
FROM d
