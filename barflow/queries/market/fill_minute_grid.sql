WITH traded AS (
    SELECT symbol, date_trunc('minute', ts) AS minute, arg_max("close", ts) AS "close", sum(volume) AS volume
    FROM stored_bars
    GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS ts
    FROM traded
    GROUP BY symbol, minute::DATE
)
SELECT grid.symbol, ts, "close", CASE WHEN ts = minute THEN volume ELSE 0 END AS volume,
       date_diff('minute', minute, ts)::INTEGER AS stale_minutes
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND ts >= minute
