WITH RECURSIVE {{decoded_messages}},
{{ticks}},
live AS (SELECT * FROM ticks WHERE arrived_at >= '2024-01-01'),
sequences AS (
    SELECT seq, symbol, ts, "close" FROM live
    UNION ALL
    SELECT NULL, symbol, ts, "close" FROM stored_bars WHERE ts < '2024-01-01'
),
to_score AS (
    SELECT seq AS id, (SELECT max(model_id) FROM forecast_models) AS model_id,
           list("close") OVER (PARTITION BY symbol ORDER BY seq NULLS FIRST, ts ROWS 31 PRECEDING) AS closes
    FROM sequences
    QUALIFY id IS NOT NULL
),
{{forecasts}}
SELECT seq, symbol, ts + INTERVAL 1 MINUTE AS forecast_ts, prediction FROM live LEFT JOIN forecasts ON id = seq
