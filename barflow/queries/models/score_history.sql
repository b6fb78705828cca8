WITH RECURSIVE {{bar_windows}},
to_score AS (
    SELECT {symbol: symbol, ts: ts} AS id, (SELECT max(model_id) FROM forecast_models) AS model_id, closes
    FROM bar_windows
),
{{forecasts}}
SELECT id.symbol, id.ts, id.ts + INTERVAL 1 MINUTE AS forecast_ts, prediction, later."close" AS actual
FROM forecasts LEFT JOIN stored_bars later ON later.symbol = id.symbol AND later.ts = id.ts + INTERVAL 1 MINUTE
