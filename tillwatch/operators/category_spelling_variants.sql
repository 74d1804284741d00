, vals AS (
  SELECT category AS raw_value FROM transactions WHERE category IS NOT NULL
  UNION ALL SELECT category FROM test_purchases WHERE category IS NOT NULL
), counted AS (
  SELECT raw_value, COUNT(*) AS rows,
         lower(regexp_replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS canonical
  FROM vals GROUP BY raw_value
)
SELECT canonical, raw_value, rows FROM counted
WHERE canonical IN (SELECT canonical FROM counted GROUP BY canonical HAVING COUNT(*) >= 2)
