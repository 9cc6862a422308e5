-- Distinct categories in the ledger.
SELECT DISTINCT category FROM ledger
