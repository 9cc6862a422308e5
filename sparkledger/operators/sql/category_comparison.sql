-- All-time total per stored type and category.
SELECT type, category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total
FROM ledger
GROUP BY type, category
ORDER BY type, total DESC, category
