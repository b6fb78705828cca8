WITH covered AS (SELECT DISTINCT symbol, date_trunc('minute', ts) AS minute FROM stored_bars)
SELECT symbol, lag(minute) OVER (PARTITION BY symbol ORDER BY minute) + INTERVAL 1 MINUTE AS gap_start,
       minute - INTERVAL 1 MINUTE AS gap_end, date_diff('minute', gap_start, minute) AS missing_minutes
FROM covered
QUALIFY missing_minutes > 0
