WITH falls AS (
    SELECT symbol, ts, "close", max("close") OVER (PARTITION BY symbol ORDER BY ts) AS peak, 1 - "close" / peak AS fall
    FROM stored_bars
    WHERE "close" > 0
),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, ts) = 1)
SELECT symbol, trough.fall AS drawdown, min(bar.ts) FILTER (bar."close" = trough.peak) AS peak_ts,
       trough.peak AS peak_close, trough.ts AS trough_ts, trough."close" AS trough_close,
       min(bar.ts) FILTER (trough.fall > 0 AND bar.ts > trough.ts AND bar."close" >= trough.peak) AS recovered_ts
FROM troughs trough JOIN falls bar USING (symbol)
GROUP BY ALL
