cell_texts AS (
    SELECT series, row_key,
           arg_max(cell_value, put_seq) FILTER (qualifier = 'time:timestamp')::VARCHAR AS time_text,
           arg_max(cell_value, put_seq) FILTER (qualifier = 'price:close')::VARCHAR AS close_text
    FROM series_cells
    GROUP BY ALL
),
cell_rows AS (
    SELECT *, regexp_replace(row_key, '\|[^|]*$', '') AS symbol,
           CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text AND length(time_text) = 19
                THEN time_text::TIMESTAMP END AS ts,
           CASE WHEN regexp_full_match(close_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(close_text AS DOUBLE)) THEN close_text::DOUBLE END AS "close"
    FROM cell_texts
)
