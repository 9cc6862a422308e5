-- Ten named counts of rows that break the ledger's conventions.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
f AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE day IS NULL) AS no_day,
         count(*) FILTER (WHERE day IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS unpadded_date,
         count(*) FILTER (WHERE type IS NULL OR type NOT IN ('income', 'expense')) AS other_type,
         count(*) FILTER (WHERE (type = 'expense' AND category NOT IN ('Food & Dining', 'Transportation',
             'Shopping', 'Entertainment', 'Bills & Utilities', 'Healthcare', 'Education', 'Travel',
             'Groceries', 'Other Expenses'))
           OR (type = 'income' AND category NOT IN ('Salary', 'Freelance', 'Business', 'Investment',
             'Gift', 'Other Income'))) AS non_standard_category,
         count(*) FILTER (WHERE description IS NULL OR description = '') AS empty_description,
         count(*) FILTER (WHERE isnan(amount) OR isinf(amount) OR amount <= 0) AS not_positive,
         count(*) FILTER (WHERE NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
           AND regexp_matches(CAST(amount AS VARCHAR), '\.[0-9]{3,}')) AS sub_cent,
         count(*) - count(DISTINCT (transaction_id, date, type, category, amount, description, created_at)) AS repeated_rows,
         count(*) - count(DISTINCT transaction_id) AS repeated_ids
  FROM l)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count
FROM f UNPIVOT (row_count FOR check_name IN (rows, repeated_rows, repeated_ids, no_day, unpadded_date,
  other_type, non_standard_category, empty_description, not_positive, sub_cent))
