WITH {{lake_files}},
{{lake_bars}}
SELECT symbol, ts::DATE AS day, ts, "open", high, low, "close", volume, lake_bars.day AS file_day
FROM lake_bars
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_day, "open", high, low, "close", volume) = 1
