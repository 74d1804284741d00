SELECT * FROM tp
