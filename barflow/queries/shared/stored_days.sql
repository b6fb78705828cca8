clean_bars AS (SELECT symbol, ts::DATE AS day, ts, "open", high, low, "close", volume FROM stored_bars)
