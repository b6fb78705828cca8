WITH {{envelope_bars}},
spans AS (
    SELECT seq, symbol, CASE WHEN any_value(body) IS NOT NULL THEN count(row_idx) END AS row_count,
           arg_min(ts, row_idx) AS first_ts, arg_max(ts, row_idx) AS last_ts,
           symbol || strftime(last_ts, '/%Y/%-m/data_%-d.csv') AS lake_path
    FROM envelopes LEFT JOIN envelope_bars USING (seq, symbol)
    GROUP BY seq, symbol
)
SELECT seq, symbol,
       CASE WHEN row_count IS NULL THEN 'unreadable'
            WHEN lake_path IS NULL THEN 'empty'
            WHEN seq = min(seq) OVER (PARTITION BY lake_path) THEN 'landed'
            ELSE 'skipped' END AS status,
       row_count, first_ts, last_ts, lake_path
FROM spans
