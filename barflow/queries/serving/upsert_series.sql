WITH {{points}}
SELECT * FROM points
