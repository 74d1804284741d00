, s AS (
  SELECT category, COUNT(*) AS transactions, AVG(CAST(id_check_complete AS INTEGER)) AS check_complete_rate
  FROM tx GROUP BY category
), v AS (
  SELECT category, COUNT(*) AS test_purchases,
         AVG(CASE WHEN test_purchase_pass THEN 1 ELSE 0 END) AS test_pass_rate
  FROM tp GROUP BY category
)
SELECT COALESCE(s.category, v.category) AS category, COALESCE(s.transactions, 0) AS transactions,
       s.check_complete_rate, COALESCE(v.test_purchases, 0) AS test_purchases, v.test_pass_rate
FROM s FULL OUTER JOIN v ON s.category IS NOT DISTINCT FROM v.category
