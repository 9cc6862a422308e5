-- What became of every submission; stored ones are not judged again.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM entries),
c AS (
  SELECT entry_id, channel,
         nullif(regexp_replace(type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS type,
         nullif(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS category,
         nullif(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS amount_text,
         nullif(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS date_text
  FROM e),
j AS (
  SELECT entry_id, channel,
         CASE WHEN type IS NULL OR type NOT IN ('income', 'expense') THEN 'invalid_type'
              WHEN NOT coalesce(regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND try_cast(try_cast(amount_text AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) > 0, false) THEN 'invalid_amount'
              WHEN category IS NULL THEN 'missing_category'
              WHEN date_text IS NOT NULL AND NOT coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND NOT starts_with(date_text, '0000') AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL, false) THEN 'invalid_date' END AS reason
  FROM c),
b AS (SELECT DISTINCT ON (entry_id) entry_id, transaction_id FROM booked)
SELECT entry_id, channel,
       CASE WHEN b.transaction_id IN (SELECT transaction_id FROM removals) THEN 'removed'
            WHEN b.transaction_id IS NOT NULL THEN 'stored'
            WHEN reason IS NOT NULL THEN 'rejected' ELSE 'waiting' END AS outcome,
       CASE WHEN b.transaction_id IS NULL THEN reason END AS reject_reason,
       b.transaction_id
FROM j FULL JOIN b USING (entry_id)
