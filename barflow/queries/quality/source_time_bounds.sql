WITH {{decoded_messages}},
{{ticks}},
history AS (
    SELECT symbol, count(*) AS n, min(ts) AS history_first, max(ts) AS history_last
    FROM raw_bars WHERE ts IS NOT NULL GROUP BY symbol
),
feed AS (SELECT symbol, count(*) AS n, min(ts) AS tick_first, max(ts) AS tick_last FROM ticks GROUP BY symbol)
SELECT symbol, coalesce(history.n, 0) AS history_rows, history_first, history_last, coalesce(feed.n, 0) AS tick_rows,
       tick_first, tick_last, date_diff('second', history_last, tick_first) AS seam_seconds
FROM history FULL JOIN feed USING (symbol)
