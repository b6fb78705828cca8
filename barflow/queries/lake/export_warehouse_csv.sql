WITH {{complete_bars}},
{{clean_bars}},
{{examples}}
SELECT symbol || strftime(day, '/%Y/%-m/data_%-d.csv') AS file_path, * EXCLUDE (day, label_ts) FROM examples
