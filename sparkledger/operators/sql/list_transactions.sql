-- The 100 newest expense rows of Food & Dining by business day.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT transaction_id, date, type, category, amount, description, created_at
FROM l
WHERE type = 'expense' AND category = 'Food & Dining'
ORDER BY day DESC NULLS LAST, created_at DESC, transaction_id DESC
LIMIT 100
