WITH {{envelope_bars}}
SELECT * FROM envelope_bars
