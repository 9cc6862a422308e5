-- Rows whose business day lies in 2024-03-01 .. 2024-04-01, both included.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT transaction_id, date, type, category, amount, description, created_at
FROM l
WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-04-01'
