-- Reads clean_bars(symbol, day, ts, open, high, low, close, volume).
featured AS (
    SELECT *, (high + low) / 2 AS price_avg, "close" - "open" AS price_change,
           avg("close") OVER (in_day ROWS 5 PRECEDING) AS moving_avg,
           stddev_samp("close") OVER (in_day ROWS 5 PRECEDING) AS volatility,
           lead("close") OVER in_day AS future_close, lead(ts) OVER in_day AS label_ts
    FROM clean_bars
    WINDOW in_day AS (PARTITION BY symbol, day ORDER BY ts)
),
examples AS (SELECT * FROM featured WHERE volatility IS NOT NULL AND future_close IS NOT NULL)
