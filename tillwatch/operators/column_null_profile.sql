, cols AS (
  SELECT 'shop_dimensions' AS table_name, c.column_name, c.value FROM (
    SELECT UNNEST([
      {'column_name': 'store_number', 'value': store_number},
      {'column_name': 'shop_name', 'value': shop_name},
      {'column_name': 'region', 'value': region},
      {'column_name': 'format', 'value': format}]) AS c FROM shop_dimensions)
  UNION ALL
  SELECT 'transactions', c.column_name, c.value FROM (
    SELECT UNNEST([
      {'column_name': 'transaction_id', 'value': transaction_id},
      {'column_name': 'store_number', 'value': store_number},
      {'column_name': 'transaction_date', 'value': transaction_date},
      {'column_name': 'transaction_time', 'value': transaction_time},
      {'column_name': 'user_id', 'value': user_id},
      {'column_name': 'category', 'value': category},
      {'column_name': 'id_check_complete', 'value': id_check_complete},
      {'column_name': 'id_check_passed', 'value': id_check_passed},
      {'column_name': 'loaded_at', 'value': CAST(epoch_us(loaded_at) AS VARCHAR)}]) AS c FROM transactions)
  UNION ALL
  SELECT 'test_purchases', c.column_name, c.value FROM (
    SELECT UNNEST([
      {'column_name': 'test_purchase_id', 'value': test_purchase_id},
      {'column_name': 'store_number', 'value': store_number},
      {'column_name': 'test_purchase_date', 'value': test_purchase_date},
      {'column_name': 'test_purchase_time', 'value': test_purchase_time},
      {'column_name': 'user_id', 'value': user_id},
      {'column_name': 'category', 'value': category},
      {'column_name': 'test_purchase_pass', 'value': test_purchase_pass},
      {'column_name': 'loaded_at', 'value': CAST(epoch_us(loaded_at) AS VARCHAR)}]) AS c FROM test_purchases)
)
SELECT table_name, column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE value IS NULL) AS null_rows,
       COUNT(DISTINCT value) AS distinct_values
FROM cols GROUP BY table_name, column_name
