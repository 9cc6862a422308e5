-- Ids stored more than once, and whether all copies are equal.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count,
       count(DISTINCT (date, type, category, amount, description, created_at)) = 1 AS identical
FROM ledger
GROUP BY transaction_id
HAVING count(*) > 1
