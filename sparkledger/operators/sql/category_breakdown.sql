-- March 2024: total and count per known type and category.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger)
SELECT type, category, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM l
WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND type IN ('income', 'expense')
GROUP BY type, category
ORDER BY type, total DESC, category
