, codes AS (SELECT DISTINCT store_number FROM shops WHERE store_number IS NOT NULL)
, checked AS (
  SELECT r.*, list_sort(list_filter([
    CASE WHEN r.transaction_id IS NULL THEN 'null_transaction_id' END,
    CASE WHEN r.store_number IS NULL THEN 'null_store_number' END,
    CASE WHEN r.user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN r.transaction_date IS NULL THEN 'null_transaction_date' END,
    CASE WHEN r.transaction_time IS NULL THEN 'null_transaction_time' END,
    CASE WHEN r.category IS NULL THEN 'null_category' END,
    CASE WHEN r.id_check_complete IS NULL THEN 'null_check_complete' END,
    CASE WHEN r.store_number IS NOT NULL AND lpad(r.store_number, 3, '0') NOT IN (SELECT store_number FROM codes) THEN 'unknown_store' END,
    CASE WHEN r.id_check_passed IS NOT NULL AND lower(r.id_check_complete) = 'false' THEN 'outcome_without_check' END,
    CASE WHEN lower(r.id_check_complete) = 'true' AND r.id_check_passed IS NULL THEN 'check_without_outcome' END,
    CASE WHEN (r.transaction_date IS NOT NULL AND try_strptime(r.transaction_date, '%Y-%m-%d') IS NULL)
           OR (r.transaction_time IS NOT NULL AND NOT regexp_full_match(r.transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
           OR (r.id_check_complete IS NOT NULL AND lower(r.id_check_complete) NOT IN ('true', 'false'))
           OR (r.id_check_passed IS NOT NULL AND lower(r.id_check_passed) NOT IN ('true', 'false'))
         THEN 'malformed_value' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM transactions r
)
SELECT * FROM checked WHERE len(reasons) > 0
