lake_fields AS (
    SELECT file_path, line_no, symbol, day, len(string_split(line_text, ',')) = len(header) AS fits,
           unnest(header) AS name, unnest(string_split(line_text, ',')) AS text
    FROM lake_lines JOIN lake_files USING (file_path)
    WHERE line_no > 1 AND line_text <> ''
),
lake_values AS (
    SELECT *,
           CASE WHEN fits AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19
                THEN text::TIMESTAMP END AS time,
           CASE WHEN fits AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS number
    FROM lake_fields
),
lake_bars AS (
    SELECT file_path, line_no, symbol, day, max(time) FILTER (name = 'timestamp') AS ts,
           max(number) FILTER (name = 'open') AS "open", max(number) FILTER (name = 'high') AS high,
           max(number) FILTER (name = 'low') AS low, max(number) FILTER (name = 'close') AS "close",
           max(number) FILTER (name = 'volume') AS volume,
           CASE WHEN NOT fits THEN 'malformed'
                WHEN ts IS NULL OR "open" + high + low + "close" + volume IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status
    FROM lake_values
    GROUP BY file_path, line_no, symbol, day, fits
)
