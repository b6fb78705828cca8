WITH {{points}}
SELECT *
FROM (SELECT symbol, max(ts) AS real_ts, arg_max(real_close, ts) AS real_close FROM real_points GROUP BY symbol)
FULL JOIN (SELECT symbol, max(ts) AS pred_ts, arg_max(pred_close, ts) AS pred_close FROM pred_points GROUP BY symbol)
USING (symbol)
