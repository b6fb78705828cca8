WITH {{decoded_messages}},
{{ticks}}
SELECT 'history' AS origin, symbol, ts AS old_ts,
       TIMESTAMP '2024-11-30 23:59:00' - (max(ts) OVER (PARTITION BY symbol) - ts) AS new_ts, "close"
FROM stored_bars
UNION ALL
SELECT 'stream', symbol, ts, TIMESTAMP '2024-12-01 00:00:00' + (ts - min(ts) OVER (PARTITION BY symbol)), "close"
FROM ticks
