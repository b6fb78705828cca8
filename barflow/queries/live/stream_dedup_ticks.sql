WITH {{decoded_messages}},
{{ticks}}
SELECT * FROM ticks QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts, "close")
