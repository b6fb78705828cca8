WITH {{points}},
errors AS (
    SELECT symbol, pred_close - real_close AS error,
           unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period
    FROM real_points LEFT JOIN pred_points USING (symbol, ts)
)
SELECT symbol, period, count(*) AS real_points, count(error) AS pairs, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM errors
GROUP BY ALL
