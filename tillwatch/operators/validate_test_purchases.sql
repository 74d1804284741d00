, codes AS (SELECT DISTINCT store_number FROM shops WHERE store_number IS NOT NULL)
, sellers AS (SELECT DISTINCT user_id FROM tx WHERE user_id IS NOT NULL)
, checked AS (
  SELECT r.*, list_sort(list_filter([
    CASE WHEN r.test_purchase_id IS NULL THEN 'null_test_purchase_id' END,
    CASE WHEN r.store_number IS NULL THEN 'null_store_number' END,
    CASE WHEN r.user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN r.test_purchase_date IS NULL THEN 'null_test_purchase_date' END,
    CASE WHEN r.test_purchase_time IS NULL THEN 'null_test_purchase_time' END,
    CASE WHEN r.category IS NULL THEN 'null_category' END,
    CASE WHEN r.test_purchase_pass IS NULL THEN 'null_outcome' END,
    CASE WHEN r.store_number IS NOT NULL AND lpad(r.store_number, 3, '0') NOT IN (SELECT store_number FROM codes) THEN 'unknown_store' END,
    CASE WHEN r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM sellers) THEN 'unknown_cashier' END,
    CASE WHEN (r.test_purchase_date IS NOT NULL AND try_strptime(r.test_purchase_date, '%Y-%m-%d') IS NULL)
           OR (r.test_purchase_time IS NOT NULL AND NOT regexp_full_match(r.test_purchase_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
           OR (r.test_purchase_pass IS NOT NULL AND lower(r.test_purchase_pass) NOT IN ('true', 'false'))
         THEN 'malformed_value' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM test_purchases r
)
SELECT * FROM checked WHERE len(reasons) > 0
