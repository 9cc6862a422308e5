-- Non-standard categories in use per known type.
SELECT type, category, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS total
FROM ledger
WHERE (type = 'expense' AND category NOT IN ('Food & Dining', 'Transportation', 'Shopping',
        'Entertainment', 'Bills & Utilities', 'Healthcare', 'Education', 'Travel', 'Groceries',
        'Other Expenses'))
   OR (type = 'income' AND category NOT IN ('Salary', 'Freelance', 'Business', 'Investment',
        'Gift', 'Other Income'))
GROUP BY type, category
ORDER BY row_count DESC, type, category
