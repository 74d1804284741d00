-- Shared typed inputs for the SQL statements of the jobs.
WITH shops AS (
  SELECT lpad(store_number, 3, '0') AS store_number, shop_name, region, format
  FROM shop_dimensions
), tx AS (
  SELECT transaction_id,
         lpad(store_number, 3, '0') AS store_number,
         transaction_date::DATE AS transaction_date,
         transaction_time,
         (transaction_date || ' ' || transaction_time)::TIMESTAMP AS transaction_datetime,
         user_id,
         category,
         lower(id_check_complete)::BOOLEAN AS id_check_complete,
         lower(id_check_passed)::BOOLEAN AS id_check_passed,
         loaded_at
  FROM transactions
), tp AS (
  SELECT test_purchase_id,
         lpad(store_number, 3, '0') AS store_number,
         test_purchase_date::DATE AS test_purchase_date,
         test_purchase_time,
         (test_purchase_date || ' ' || test_purchase_time)::TIMESTAMP AS test_purchase_datetime,
         user_id,
         category,
         lower(test_purchase_pass)::BOOLEAN AS test_purchase_pass,
         loaded_at
  FROM test_purchases
)
