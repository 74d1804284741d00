, joined AS (
  SELECT s.store_number, s.region, s.format, t.id_check_complete
  FROM tx t JOIN shops s ON s.store_number = t.store_number
)
SELECT CASE GROUPING(region, format) WHEN 0 THEN 'region_format' WHEN 1 THEN 'region' ELSE 'estate' END AS level,
       region, format,
       COUNT(DISTINCT store_number) AS shops,
       COUNT(*) AS transactions,
       (COUNT(*) FILTER (WHERE id_check_complete))::DOUBLE / NULLIF(COUNT(id_check_complete), 0) AS check_complete_rate
FROM joined
GROUP BY ROLLUP (region, format)
