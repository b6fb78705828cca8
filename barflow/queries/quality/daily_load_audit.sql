WITH marked AS (
    SELECT *, coalesce(ts::DATE, landed_at::DATE - 1) AS day,
           (ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close")
               AND isfinite(volume)) IS TRUE AS complete,
           count(DISTINCT ("open", high, low, "close", volume)) OVER (PARTITION BY symbol, ts, complete) AS versions
    FROM raw_bars
)
SELECT symbol, day, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete) - count(DISTINCT ts) FILTER (complete) AS surplus_rows,
       count(DISTINCT ts) FILTER (complete) AS clean_bars,
       count(DISTINCT ts) FILTER (complete AND versions > 1) AS conflicting_bars,
       1440 - count(DISTINCT date_trunc('minute', ts)) FILTER (complete) AS missing_minutes,
       count(*) FILTER (landed_at::DATE - day >= 2) AS late_rows
FROM marked
GROUP BY symbol, day
