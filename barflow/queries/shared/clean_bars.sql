clean_bars AS (
    SELECT symbol, ts::DATE AS day, ts, "open", high, low, "close", volume
    FROM complete_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY "open", high, low, "close", volume) = 1
)
