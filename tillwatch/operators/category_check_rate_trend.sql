SELECT category, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE id_check_complete) AS checks_completed,
       AVG(CAST(id_check_complete AS INTEGER)) AS check_complete_rate
FROM tx WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
