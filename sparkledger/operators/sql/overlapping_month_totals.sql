-- 2024 month totals where each month also includes the first day of the next.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
b AS (
  SELECT type, amount, date_trunc('month', day) AS bucket FROM l WHERE day IS NOT NULL
  UNION ALL
  SELECT type, amount, date_trunc('month', day) - INTERVAL 1 MONTH FROM l
  WHERE day IS NOT NULL AND day(day) = 1)
SELECT 2024 AS year, CAST(month(bucket) AS INTEGER) AS month,
       coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS income,
       coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS expenses,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM b WHERE year(bucket) = 2024
GROUP BY 2 ORDER BY 2
