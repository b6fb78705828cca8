WITH {{decoded_messages}},
{{ticks}}
SELECT seq, symbol, ts, "close", avg("close") OVER earlier AS window_mean,
       stddev_samp("close") OVER earlier AS window_sd, ("close" - window_mean) / window_sd AS z_score
FROM ticks
WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 32 AND min("close") OVER earlier < max("close") OVER earlier AND abs(z_score) > 4
