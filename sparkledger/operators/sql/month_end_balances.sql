-- Rows of ledger and booked that were entered, and not yet asked to be deleted, at each month's end.
WITH l AS (
  SELECT transaction_id, type, CAST(amount AS DECIMAL(30, 6)) AS amount, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS entered
  FROM (SELECT transaction_id, type, amount, created_at FROM ledger UNION ALL SELECT transaction_id, type, amount, created_at FROM booked)
  WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
r AS (SELECT transaction_id, min(requested_at) AS removed FROM removals GROUP BY transaction_id),
m AS (SELECT unnest(generate_series(date_trunc('month', min(entered)), date_trunc('month', max(entered)), INTERVAL 1 MONTH)) AS month FROM l),
j AS (
  SELECT month, type, amount FROM m
  LEFT JOIN (SELECT l.*, removed FROM l LEFT JOIN r USING (transaction_id)) AS x
    ON entered < month + INTERVAL 1 MONTH AND (removed IS NULL OR removed >= month + INTERVAL 1 MONTH))
SELECT CAST(year(month) AS INT) AS year, CAST(month(month) AS INT) AS month,
       coalesce(CAST(sum(amount) FILTER (type = 'income') AS DOUBLE), 0) AS income,
       coalesce(CAST(sum(amount) FILTER (type = 'expense') AS DOUBLE), 0) AS expenses,
       CAST(coalesce(sum(amount) FILTER (type = 'income'), 0) - coalesce(sum(amount) FILTER (type = 'expense'), 0) AS DOUBLE) AS balance,
       count(amount) AS transaction_count
FROM j GROUP BY ALL ORDER BY 1, 2
