valid_puts AS (SELECT * FROM series_puts WHERE ts IS NOT NULL AND isfinite("close")),
points AS (
    SELECT series, symbol, ts, "close", seq, count(*) OVER (PARTITION BY series, symbol, ts) AS put_count
    FROM valid_puts
    QUALIFY row_number() OVER (PARTITION BY series, symbol, ts ORDER BY seq DESC) = 1
),
real_points AS (SELECT symbol, ts, "close" AS real_close FROM points WHERE series = 'real'),
pred_points AS (SELECT symbol, ts, "close" AS pred_close FROM points WHERE series = 'pred')
