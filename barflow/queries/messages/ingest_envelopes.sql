WITH {{envelope_bars}}
SELECT *, NULL::BIGINT AS seq FROM stored_bars
UNION ALL
SELECT symbol, ts, "open", high, low, "close", volume, seq
FROM envelope_bars ANTI JOIN stored_bars USING (symbol, ts)
WHERE ts IS NOT NULL AND "open" + high + low + "close" + volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq, "open", high, low, "close", volume) = 1
