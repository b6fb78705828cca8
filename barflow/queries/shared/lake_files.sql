lake_files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS symbol, string_split(line_text, ',') AS header,
           try_strptime(regexp_extract(file_path, '^[^/]+/(.*)$', 1), '%Y/%m/data_%d.csv')::DATE AS day
    FROM lake_lines
    WHERE line_no = 1 AND file_path = symbol || strftime(day, '/%Y/%-m/data_%-d.csv')
)
