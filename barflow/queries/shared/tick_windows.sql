tick_windows AS (
    SELECT *, list("close") OVER (PARTITION BY symbol ORDER BY seq ROWS 31 PRECEDING) AS closes FROM ticks
)
