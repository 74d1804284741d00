SELECT CASE WHEN hour(transaction_datetime) BETWEEN 8 AND 11 THEN 'Morning (08-12)'
            WHEN hour(transaction_datetime) BETWEEN 12 AND 16 THEN 'Afternoon (12-17)'
            WHEN hour(transaction_datetime) BETWEEN 17 AND 19 THEN 'Early evening (17-20)'
            WHEN hour(transaction_datetime) BETWEEN 20 AND 22 THEN 'Late evening (20-22)'
            ELSE 'Outside typical window' END AS time_of_day_band,
       category, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE id_check_complete) AS checks_completed,
       AVG(CAST(id_check_complete AS INTEGER)) AS check_complete_rate
FROM tx GROUP BY 1, 2
