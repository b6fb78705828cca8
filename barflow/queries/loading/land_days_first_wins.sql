SELECT symbol, ts::DATE AS day, ts, "open", high, low, "close", volume, landed_at
FROM raw_bars
WHERE ts IS NOT NULL
QUALIFY landed_at = min(landed_at) OVER (PARTITION BY symbol, day)
