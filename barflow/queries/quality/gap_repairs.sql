WITH {{decoded_messages}},
{{ticks}},
placed AS (SELECT symbol, date_trunc('minute', ts) AS minute, ts AS time, seq, "close" AS price FROM ticks),
covered AS (SELECT symbol, date_trunc('minute', ts) AS minute FROM stored_bars)
SELECT symbol, minute AS ts, first(price ORDER BY time, seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY time, seq) AS "close", count(*) AS ticks
FROM placed ANTI JOIN covered USING (symbol, minute)
GROUP BY symbol, minute
