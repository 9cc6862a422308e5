-- Readable statement lines for every row, newest business day first.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT substr(transaction_id, 1, 8) || '...' AS short_id,
       date,
       strftime(day, '%b %-d, %Y') AS date_label,
       upper(substr(type, 1, 1)) || lower(substr(type, 2)) AS type_label,
       category,
       CASE WHEN amount < 0 THEN '-$' ELSE '$' END
         || CAST(CAST(round_even(CAST(abs(amount) AS DECIMAL(30, 6)), 2) AS DECIMAL(32, 2)) AS VARCHAR) AS amount_label,
       CASE WHEN type = 'income' THEN amount ELSE -amount END AS signed_amount,
       substr(coalesce(description, ''), 1, 30) AS description
FROM l
ORDER BY day DESC NULLS LAST, created_at DESC, transaction_id DESC
