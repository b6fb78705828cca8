WITH neighbours AS (
    SELECT symbol, ts, "close", lag("close") OVER history AS close_before, lead("close") OVER history AS close_after,
           list_append(list("close") OVER (history ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING), close_after) AS others
    FROM stored_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
),
judged AS (
    SELECT *, list_avg([abs(others[i + 1] - others[i]) FOR i IN range(1, len(others))]) AS mean_move,
           greatest(5 * mean_move, 0.01::DOUBLE * abs(close_before)) AS bar
    FROM neighbours
)
SELECT symbol, ts, "close", close_before, close_after, mean_move
FROM judged
WHERE "close" - close_before > bar AND "close" - close_after > bar
   OR close_before - "close" > bar AND close_after - "close" > bar
