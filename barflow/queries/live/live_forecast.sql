WITH RECURSIVE {{decoded_messages}},
{{ticks}},
{{tick_windows}},
to_score AS (SELECT seq AS id, (SELECT max(model_id) FROM forecast_models) AS model_id, closes FROM tick_windows),
{{forecasts}},
{{served_points}}
SELECT * FROM served_points
