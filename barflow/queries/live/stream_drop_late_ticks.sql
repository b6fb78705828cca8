WITH RECURSIVE {{decoded_messages}},
{{ticks}},
judged AS (
    SELECT *, coalesce(ts > max(ts) OVER earlier, true) AS accepted
    FROM ticks
    WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
to_score AS (
    SELECT seq AS id, (SELECT max(model_id) FROM forecast_models) AS model_id,
           list("close") OVER (PARTITION BY symbol ORDER BY seq ROWS 31 PRECEDING) AS closes
    FROM judged
    WHERE accepted
),
{{forecasts}}
SELECT seq, symbol, ts, "close", accepted, prediction FROM judged LEFT JOIN forecasts ON id = seq
