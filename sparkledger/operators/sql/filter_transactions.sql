-- Rows stored as type expense and category Gift, exact text.
SELECT transaction_id, date, type, category, amount, description, created_at
FROM ledger
WHERE type = 'expense' AND category = 'Gift'
