SELECT store_number, COUNT(*) AS shop_rows,
       COALESCE(list_sort(list_distinct(list(shop_name) FILTER (WHERE shop_name IS NOT NULL))), []::VARCHAR[]) AS shop_names
FROM shops WHERE store_number IS NOT NULL
GROUP BY store_number HAVING COUNT(*) >= 2
