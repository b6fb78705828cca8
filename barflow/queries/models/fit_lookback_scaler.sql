WITH {{bar_windows}},
slots AS (SELECT (generate_subscripts(closes, 1) - 1)::INTEGER AS slot, unnest(closes) AS x FROM bar_windows)
SELECT slot, count(*) AS windows, avg(x) AS center, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale,
       min(x) AS min_close, max(x) AS max_close
FROM slots
GROUP BY slot
