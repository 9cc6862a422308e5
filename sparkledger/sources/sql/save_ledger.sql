-- Every stored row beside the first day of its business day's month.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start,
       transaction_id, date, type, category, amount, description, created_at
FROM l
