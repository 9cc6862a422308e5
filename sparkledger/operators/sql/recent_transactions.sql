-- The ten rows entered last, by entry time.
SELECT CAST(rank AS INTEGER) AS rank, id, date, type, category, amount, description
FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, transaction_id DESC) AS rank,
         transaction_id AS id, date, type, category, amount,
         coalesce(description, '') AS description
  FROM ledger)
WHERE rank <= 10
ORDER BY rank
