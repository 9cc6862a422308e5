-- Each category's ten newest rows by business day.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT category, CAST(rank AS INTEGER) AS rank, transaction_id, date, type, amount, description
FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY day DESC NULLS LAST, created_at DESC, transaction_id DESC) AS rank
  FROM l)
WHERE rank <= 10
