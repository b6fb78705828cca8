-- Reads ticks and forecasts.
served_points AS (
    SELECT 'real' AS series, symbol, ts, arg_max("close", seq) AS "close" FROM ticks GROUP BY symbol, ts
    UNION ALL
    SELECT 'pred', symbol, ts + INTERVAL 1 MINUTE, arg_max(prediction, seq)
    FROM ticks JOIN forecasts ON id = seq
    GROUP BY symbol, ts
)
