WITH RECURSIVE {{decoded_messages}},
{{ticks}},
{{tick_windows}},
to_score AS (
    SELECT seq AS id, (SELECT max(model_id) FROM forecast_models WHERE saved_at <= arrived_at) AS model_id, closes
    FROM tick_windows
),
{{forecasts}}
SELECT seq, symbol, ts + INTERVAL 1 MINUTE AS forecast_ts, model_id, prediction
FROM tick_windows LEFT JOIN forecasts ON id = seq
WHERE len(closes) = 32
