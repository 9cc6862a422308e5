-- For each distinct requested id: rows it removes and whether it was found.
WITH r AS (SELECT DISTINCT transaction_id FROM removals WHERE transaction_id IS NOT NULL),
h AS (SELECT transaction_id, count(*) AS n FROM ledger GROUP BY transaction_id)
SELECT r.transaction_id, CAST(coalesce(h.n, 0) AS BIGINT) AS removed_count, coalesce(h.n, 0) > 0 AS found
FROM r LEFT JOIN h ON h.transaction_id = r.transaction_id
