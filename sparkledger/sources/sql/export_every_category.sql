-- Every row beside its category slug, by slug and then newest first.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT replace(replace(category, ' ', '_'), '&', 'and') AS slug,
       transaction_id, date, type, category, amount, description, created_at FROM l
ORDER BY slug, day DESC NULLS LAST, created_at DESC, transaction_id DESC
