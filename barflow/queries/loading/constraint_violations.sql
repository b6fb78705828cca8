SELECT *,
       concat_ws(',',
           CASE WHEN ts IS NULL THEN 'ts' END,
           CASE WHEN isfinite("open") IS NOT TRUE THEN 'open' END,
           CASE WHEN isfinite(high) IS NOT TRUE THEN 'high' END,
           CASE WHEN isfinite(low) IS NOT TRUE THEN 'low' END,
           CASE WHEN isfinite("close") IS NOT TRUE THEN 'close' END,
           CASE WHEN isfinite(volume) IS NOT TRUE THEN 'volume' END
       ) AS bad_columns,
       CASE WHEN ts IS NOT NULL THEN count(*) OVER (PARTITION BY symbol, ts) END AS key_rows
FROM raw_bars
QUALIFY bad_columns <> '' OR key_rows > 1
