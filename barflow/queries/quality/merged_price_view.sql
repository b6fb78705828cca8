WITH {{decoded_messages}},
{{ticks}}
SELECT symbol, ts, "close", 'batch' AS origin FROM stored_bars
UNION ALL
SELECT symbol, ts, arg_max("close", seq), 'stream'
FROM ticks ANTI JOIN stored_bars USING (symbol, ts)
GROUP BY symbol, ts
