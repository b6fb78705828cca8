WITH {{points}}
SELECT series, symbol, row_number() OVER (PARTITION BY series, symbol ORDER BY ts DESC)::INTEGER AS recency, ts, "close"
FROM points
QUALIFY recency <= 100
