, g AS (
  SELECT CAST(date_diff('day', transaction_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS BIGINT) AS days_late,
         COUNT(*) AS rows
  FROM tx WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT days_late, rows, rows / SUM(rows) OVER () AS share FROM g
