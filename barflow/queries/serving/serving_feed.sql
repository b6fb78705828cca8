WITH {{cell_rows}}
SELECT series, symbol,
       row_number() OVER (PARTITION BY series, symbol ORDER BY ts DESC, row_key DESC)::INTEGER AS recency, ts, "close"
FROM cell_rows
WHERE ts IS NOT NULL AND "close" IS NOT NULL
QUALIFY recency <= 100
