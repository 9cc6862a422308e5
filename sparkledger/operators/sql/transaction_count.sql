-- Number of stored rows.
SELECT CAST(count(*) AS BIGINT) AS transaction_count FROM ledger
