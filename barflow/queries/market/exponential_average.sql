WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, ts, "close", row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM stored_bars
),
smoothed AS (
    SELECT *, "close" AS ema_6, "close" AS ema_32 FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.*, 2 / 7 * bar."close" + 5 / 7 * ema_6, 2 / 33 * bar."close" + 31 / 33 * ema_32
    FROM smoothed JOIN numbered bar ON bar.symbol = smoothed.symbol AND bar.n = smoothed.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
