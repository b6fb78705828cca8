WITH days AS (
    SELECT symbol, ts::DATE AS day, arg_min("open", ts) AS "open", arg_max("close", ts) AS "close"
    FROM stored_bars
    WHERE stored_bars."open" > 0 AND stored_bars."close" > 0
    GROUP BY symbol, day
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY abs("close" / "open" - 1) DESC, symbol)::INTEGER AS place,
       symbol, "open", "close", "close" / "open" - 1 AS move
FROM days
QUALIFY place <= 10
