WITH {{points}}
SELECT series, symbol, ts, "close", seq FROM points QUALIFY ts = max(ts) OVER (PARTITION BY series, symbol)
