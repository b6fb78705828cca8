WITH {{points}},
misses AS (
    SELECT *, abs(pred_close - real_close) / real_close AS relative_error
    FROM real_points JOIN pred_points USING (symbol, ts)
    WHERE real_close > 0
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY relative_error DESC, ts)::INTEGER AS place, ts,
       real_close, pred_close, relative_error
FROM misses
QUALIFY place <= 10
