-- All-time expense total per category, largest first.
SELECT category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total
FROM ledger WHERE type = 'expense'
GROUP BY category
ORDER BY total DESC, category
