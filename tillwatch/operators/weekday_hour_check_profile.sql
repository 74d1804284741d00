SELECT CAST(isodow(transaction_date) AS BIGINT) AS day_of_week_num, CAST(hour(transaction_datetime) AS BIGINT) AS hour,
       COUNT(*) AS transactions,
       AVG(CAST(id_check_complete AS INTEGER)) AS check_complete_rate,
       AVG(CAST(id_check_passed AS INTEGER)) FILTER (WHERE id_check_complete AND id_check_passed IS NOT NULL) AS check_pass_rate
FROM tx WHERE transaction_datetime IS NOT NULL
GROUP BY 1, 2
