clean_bars AS (
    SELECT symbol, day, ts, "open", high, low, "close", volume
    FROM lake_bars
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_path, ts ORDER BY "open", high, low, "close", volume) = 1
)
