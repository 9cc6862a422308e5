-- Ledger rows whose id was not requested for deletion, exact text.
SELECT transaction_id, date, type, category, amount, description, created_at
FROM ledger
WHERE transaction_id NOT IN (SELECT transaction_id FROM removals WHERE transaction_id IS NOT NULL)
