WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)
              - row_number() OVER (PARTITION BY symbol, "close" ORDER BY ts) AS island
    FROM stored_bars
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars, "close"
FROM islands
GROUP BY symbol, ts::DATE, "close", island
HAVING bars >= 10
