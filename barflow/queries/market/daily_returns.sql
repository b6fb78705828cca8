WITH steps AS (
    SELECT *, ts::DATE AS day, ln("close" / lag("close") OVER (PARTITION BY symbol, day ORDER BY ts)) AS step
    FROM stored_bars
    WHERE "close" > 0
),
days AS (
    SELECT symbol, day, count(*) AS bars, arg_max("close", ts) AS "close", sqrt(sum(step * step)) AS realized_volatility
    FROM steps
    GROUP BY symbol, day
)
SELECT symbol, day, bars, "close", lag(day) OVER history AS previous_day,
       "close" / lag("close") OVER history - 1 AS day_return, realized_volatility
FROM days
WINDOW history AS (PARTITION BY symbol ORDER BY day)
