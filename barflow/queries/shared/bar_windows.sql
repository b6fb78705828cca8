bar_windows AS (
    SELECT symbol, ts, "close", list("close") OVER (PARTITION BY symbol ORDER BY ts ROWS 31 PRECEDING) AS closes
    FROM stored_bars
    QUALIFY len(closes) = 32
)
