WITH {{lake_files}},
fields AS (
    SELECT file_path, line_no, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name,
           unnest(string_split(line_text, ',')) AS field
    FROM lake_lines JOIN lake_files USING (file_path)
    WHERE len(string_split(line_text, ',')) = len(header)
),
cells AS (SELECT *, CASE WHEN line_no > 1 AND field NOT IN ('', 'nan') THEN field END AS text FROM fields)
SELECT file_path, column_no, column_name, count(text) AS value_count,
       CASE WHEN value_count = 0 THEN 'none'
            WHEN bool_and(regexp_full_match(text, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN value_count = count(*) FILTER (
                strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19
            ) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       column_name = 'timestamp' AND inferred_type = 'timestamp'
           OR column_name IN ('open', 'high', 'low', 'close', 'volume') AND inferred_type IN ('integer', 'double')
           AS as_expected
FROM cells
GROUP BY file_path, column_no, column_name
