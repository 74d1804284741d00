, versions AS (
  SELECT transaction_id, COUNT(*) AS n, MIN(loaded_at) AS f, MAX(loaded_at) AS l
  FROM transactions WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, store_number, transaction_date, transaction_time, user_id, category,
           id_check_complete, id_check_passed
)
SELECT transaction_id, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_versions,
       MIN(f) AS first_loaded_at, MAX(l) AS last_loaded_at
FROM versions GROUP BY transaction_id HAVING SUM(n) > 1
