, keyed AS (SELECT * FROM tp WHERE user_id IS NOT NULL AND test_purchase_date IS NOT NULL)
SELECT k.test_purchase_id, k.user_id, k.test_purchase_date, k.test_purchase_pass,
       (SELECT COUNT(*) FROM keyed f
         WHERE f.user_id = k.user_id AND f.test_purchase_pass = FALSE
           AND f.test_purchase_date >= k.test_purchase_date - INTERVAL 90 DAY
           AND f.test_purchase_date < k.test_purchase_date) AS prior_fails_90_days
FROM keyed k
