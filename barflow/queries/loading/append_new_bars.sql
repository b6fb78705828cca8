WITH {{complete_bars}},
{{clean_bars}}
SELECT * EXCLUDE (day) FROM clean_bars ANTI JOIN stored_bars USING (symbol, ts)
