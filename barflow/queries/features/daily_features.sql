WITH {{complete_bars}},
{{clean_bars}},
{{examples}}
SELECT * EXCLUDE (label_ts) FROM examples
