WITH {{stored_days}},
{{examples}},
horizons AS (SELECT symbol, ts, date_diff('second', ts, label_ts) AS seconds FROM examples)
SELECT symbol, date_trunc('month', ts)::DATE AS month, count(*) AS examples, count(*) FILTER (seconds = 60) AS on_time,
       count(*) FILTER (seconds < 60) AS too_near, count(*) FILTER (seconds > 60) AS too_far,
       max(seconds) AS max_horizon_seconds
FROM horizons
GROUP BY ALL
