-- Every row in the web listing's shape, newest business day first.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT transaction_id AS id, date, type, category, amount, coalesce(description, '') AS description, created_at
FROM l
ORDER BY day DESC NULLS LAST, created_at DESC, transaction_id DESC
