WITH {{cell_rows}}
SELECT series, row_key, symbol, ts, "close",
       CASE WHEN time_text IS NULL OR close_text IS NULL THEN 'missing_cell'
            WHEN ts IS NULL OR "close" IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status
FROM cell_rows
