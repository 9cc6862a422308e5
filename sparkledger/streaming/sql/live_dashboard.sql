-- Total and row count per stored type and category over the whole ledger.
SELECT type, category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total, CAST(count(*) AS BIGINT) AS transaction_count
FROM ledger GROUP BY type, category
