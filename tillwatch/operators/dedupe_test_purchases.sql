SELECT DISTINCT * FROM tp
