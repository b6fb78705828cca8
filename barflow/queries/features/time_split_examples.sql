WITH {{stored_days}},
{{examples}},
late_enough AS (SELECT ts FROM examples QUALIFY 5 * count(*) OVER (ORDER BY ts) >= 4 * count(*) OVER ())
SELECT symbol, ts, price_avg, price_change, moving_avg, volatility, future_close, label_ts,
       CASE WHEN ts > (SELECT min(ts) FROM late_enough) THEN 'test'
            WHEN label_ts <= (SELECT min(ts) FROM late_enough) THEN 'train'
            ELSE 'purged' END AS split
FROM examples
