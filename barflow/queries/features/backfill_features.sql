WITH {{lake_files}},
{{lake_bars}},
{{clean_lake_bars}},
{{examples}}
SELECT * EXCLUDE (label_ts) FROM examples WHERE day BETWEEN '2023-12-09' AND '2024-03-10'
