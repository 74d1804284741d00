SELECT * FROM tx
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY loaded_at DESC NULLS LAST, store_number DESC NULLS LAST, transaction_date DESC NULLS LAST,
    transaction_time DESC NULLS LAST, transaction_datetime DESC NULLS LAST, user_id DESC NULLS LAST,
    category DESC NULLS LAST, id_check_complete DESC NULLS LAST, id_check_passed DESC NULLS LAST
) = 1
