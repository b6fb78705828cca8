WITH {{points}}
SELECT symbol, ts::DATE AS day, count(*) FILTER ("close" = real_close) AS agreeing,
       count(*) FILTER ("close" <> real_close) AS differing, count(*) FILTER (real_close IS NULL) AS batch_only,
       count(*) FILTER ("close" IS NULL) AS stream_only, max(abs("close" - real_close)) AS max_difference
FROM stored_bars FULL JOIN real_points USING (symbol, ts)
GROUP BY ALL
