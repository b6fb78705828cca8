WITH {{complete_bars}},
{{clean_bars}},
{{examples}},
days AS (SELECT symbol, ts::DATE AS day, max(landed_at) >= '2024-03-01 12:00:00' AS refreshed FROM raw_bars GROUP BY ALL)
SELECT * EXCLUDE (label_ts) FROM examples JOIN days USING (symbol, day)
