WITH {{complete_bars}},
{{clean_bars}},
later AS (SELECT symbol, ts - INTERVAL 1 MINUTE AS ts, "close" AS future_close FROM clean_bars)
SELECT symbol, ts, "close", count(*) OVER frame AS frame_bars, (high + low) / 2 AS price_avg,
       "close" - "open" AS price_change, avg("close") OVER frame AS moving_avg,
       stddev_samp("close") OVER frame AS volatility, future_close
FROM clean_bars LEFT JOIN later USING (symbol, ts)
WINDOW frame AS (PARTITION BY symbol ORDER BY ts RANGE INTERVAL 5 MINUTE PRECEDING)
