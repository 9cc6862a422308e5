-- Every dated Food & Dining row as a point, oldest first.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT day, type, amount
FROM l
WHERE category = 'Food & Dining' AND day IS NOT NULL
ORDER BY day, created_at, transaction_id
