, s AS (
  SELECT transaction_date AS date, COUNT(*) AS transactions,
         COUNT(*) FILTER (WHERE id_check_complete) AS checks_completed,
         AVG(CAST(id_check_complete AS INTEGER)) AS check_complete_rate
  FROM tx WHERE transaction_date IS NOT NULL GROUP BY 1
), v AS (
  SELECT test_purchase_date AS date, COUNT(*) AS test_purchases,
         COUNT(*) FILTER (WHERE test_purchase_pass) AS test_passes
  FROM tp WHERE test_purchase_date IS NOT NULL GROUP BY 1
)
SELECT COALESCE(s.date, v.date) AS date, COALESCE(s.transactions, 0) AS transactions,
       COALESCE(s.checks_completed, 0) AS checks_completed, s.check_complete_rate,
       COALESCE(v.test_purchases, 0) AS test_purchases, COALESCE(v.test_passes, 0) AS test_passes
FROM s FULL OUTER JOIN v ON s.date = v.date
