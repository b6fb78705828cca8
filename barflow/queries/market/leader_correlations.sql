WITH {{returns}},
leaders AS (SELECT symbol FROM stored_bars GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 10),
led AS (SELECT symbol AS leader, ts, r, unnest([0, 1]) AS lag_minutes FROM returns SEMI JOIN leaders USING (symbol))
SELECT symbol, leader, lag_minutes, count(*) AS pairs,
       CASE WHEN min(own.r) < max(own.r) AND min(led.r) < max(led.r) THEN corr(own.r, led.r) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(own.r, led.r) END AS beta
FROM returns own JOIN led ON own.ts = led.ts + to_minutes(lag_minutes) AND symbol <> leader
GROUP BY symbol, leader, lag_minutes
HAVING pairs >= 10
