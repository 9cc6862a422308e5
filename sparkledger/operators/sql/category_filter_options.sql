-- Standard category names of both types with every category in use, sorted.
SELECT category FROM (
  SELECT category FROM ledger
  UNION
  SELECT * FROM (VALUES ('Salary'), ('Freelance'), ('Business'), ('Investment'), ('Gift'),
    ('Other Income'), ('Food & Dining'), ('Transportation'), ('Shopping'), ('Entertainment'),
    ('Bills & Utilities'), ('Healthcare'), ('Education'), ('Travel'), ('Groceries'),
    ('Other Expenses')) t(category))
ORDER BY category
