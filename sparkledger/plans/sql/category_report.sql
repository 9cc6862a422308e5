-- Food & Dining: statistics beside its ten newest rows by business day.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger WHERE category = 'Food & Dining'),
s AS (
  SELECT count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total, max(amount) AS hi, min(amount) AS lo FROM l),
r AS (
  SELECT *, row_number() OVER (ORDER BY day DESC NULLS LAST, created_at DESC, transaction_id DESC) AS rank FROM l)
SELECT CAST(rank AS INTEGER) AS rank, date, type, amount, substr(coalesce(description, ''), 1, 40) AS description,
       CAST(n AS BIGINT) AS transaction_count, total AS total_amount, total / n AS average_amount,
       hi AS max_amount, lo AS min_amount
FROM r, s WHERE rank <= 10
