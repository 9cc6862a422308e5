-- The four standard charts' data, stacked; the monthly trend is for 2025.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM ledger),
t AS (
  SELECT coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM l),
m AS (
  SELECT CAST(month(day) AS INTEGER) AS month,
         coalesce(CAST(sum(CASE WHEN type = 'income' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS i,
         coalesce(CAST(sum(CASE WHEN type = 'expense' THEN CAST(amount AS DECIMAL(30, 6)) END) AS DOUBLE), 0) AS e
  FROM l WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1),
cal AS (SELECT CAST(generate_series AS INTEGER) AS month FROM generate_series(1, 12))
SELECT 'expense_breakdown' AS section, CAST(NULL AS VARCHAR) AS type, category AS label,
       CAST(NULL AS INTEGER) AS month, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE) AS amount,
       CAST(NULL AS DOUBLE) AS income, CAST(NULL AS DOUBLE) AS expenses
FROM l WHERE type = 'expense' GROUP BY category
UNION ALL SELECT 'income_vs_expenses', NULL, 'Income', NULL, i, NULL, NULL FROM t
UNION ALL SELECT 'income_vs_expenses', NULL, 'Expenses', NULL, e, NULL, NULL FROM t
UNION ALL SELECT 'income_vs_expenses', NULL, 'Net Savings', NULL, i - e, NULL, NULL FROM t
UNION ALL
SELECT 'monthly_trend', NULL, strftime(make_date(2025, cal.month, 1), '%b'), cal.month, NULL,
       coalesce(m.i, 0), coalesce(m.e, 0)
FROM cal LEFT JOIN m USING (month) WHERE EXISTS (SELECT 1 FROM m)
UNION ALL
SELECT 'category_comparison', type, category, NULL, CAST(sum(CAST(amount AS DECIMAL(30, 6))) AS DOUBLE), NULL, NULL
FROM l GROUP BY type, category
