WITH RECURSIVE {{bar_windows}},
later AS (SELECT symbol, ts - INTERVAL 1 MINUTE AS ts, "close" AS target FROM stored_bars),
to_score AS (
    SELECT {symbol: symbol, ts: ts} AS id, unnest((SELECT list(model_id) FROM forecast_models)) AS model_id, *
    FROM bar_windows JOIN later USING (symbol, ts)
),
{{forecasts}}
SELECT date_trunc('month', ts)::DATE AS month, model_id, count(*) AS cases,
       sqrt(avg((prediction - target) ** 2)) AS rmse, sqrt(avg(("close" - target) ** 2)) AS naive_rmse,
       row_number() OVER (PARTITION BY month ORDER BY rmse, model_id DESC)::INTEGER AS place
FROM to_score JOIN forecasts USING (id, model_id)
GROUP BY month, model_id
