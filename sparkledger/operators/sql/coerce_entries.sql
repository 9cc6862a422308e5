-- Trimmed and parsed fields of every distinct submission.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM entries),
c AS (
  SELECT entry_id, received_at, channel,
         nullif(regexp_replace(type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS type,
         nullif(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS category,
         nullif(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS amount_text,
         description,
         nullif(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS date_text
  FROM e),
p AS (
  SELECT *,
         CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN try_cast(try_cast(amount_text AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS parsed_amount,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(date_text, '0000')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS parsed_date,
         date_text IS NOT NULL AS date_given
  FROM c),
j AS (
  SELECT *,
         CASE WHEN type IS NULL OR type NOT IN ('income', 'expense') THEN 'invalid_type'
              WHEN parsed_amount IS NULL OR parsed_amount <= 0 THEN 'invalid_amount'
              WHEN category IS NULL THEN 'missing_category'
              WHEN date_given AND parsed_date IS NULL THEN 'invalid_date' END AS reject_reason
  FROM p)
SELECT entry_id, type, category, parsed_amount, description, parsed_date, date_given FROM j
