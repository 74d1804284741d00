SELECT * FROM tx t WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_number = t.store_number)
