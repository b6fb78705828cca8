WITH {{lake_files}},
{{lake_bars}},
{{clean_lake_bars}},
{{examples}},
newest AS (SELECT symbol, max(day) AS day FROM lake_files GROUP BY symbol)
SELECT * EXCLUDE (label_ts) FROM examples SEMI JOIN newest USING (symbol, day)
