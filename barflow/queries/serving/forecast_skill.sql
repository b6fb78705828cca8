WITH {{points}},
bases AS (SELECT symbol, ts + INTERVAL 1 MINUTE AS ts, real_close AS base FROM real_points)
SELECT symbol, date_trunc('month', ts)::DATE AS month, count(*) AS cases,
       sqrt(avg((pred_close - real_close) ** 2)) AS model_rmse, sqrt(avg((base - real_close) ** 2)) AS naive_rmse,
       model_rmse / nullif(naive_rmse, 0) AS error_ratio, count(*) FILTER (real_close <> base) AS moves,
       count(*) FILTER (least(pred_close, real_close) > base OR greatest(pred_close, real_close) < base) AS hits,
       hits / nullif(moves, 0) AS hit_rate
FROM pred_points JOIN real_points USING (symbol, ts) JOIN bases USING (symbol, ts)
GROUP BY symbol, month
