WITH {{decoded_messages}},
{{ticks}},
placed AS (SELECT *, "close" AS price, time_bucket(INTERVAL 5 MINUTE, ts) AS start_ts FROM ticks)
SELECT symbol, start_ts, first(price ORDER BY ts, seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS "close", count(*) AS ticks
FROM placed
WHERE arrived_at < start_ts + INTERVAL 15 MINUTE
GROUP BY symbol, start_ts
