-- Every stored row beside its parsed business day and entry time.
SELECT transaction_id, date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, type, category, amount, description, created_at,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_ts
FROM ledger
