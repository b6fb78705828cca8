WITH widened AS (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM stored_bars)
SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), ts) AS start_ts, arg_min("open", ts) AS "open",
       max(high) AS high, min(low) AS low, arg_max("close", ts) AS "close", sum(volume) AS volume, count(*) AS bars,
       sum(volume * (high + low) / 2) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM widened
GROUP BY symbol, width_minutes, start_ts
