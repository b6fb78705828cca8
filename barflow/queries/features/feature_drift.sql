WITH {{stored_days}},
{{examples}},
monthly AS (
    SELECT symbol, date_trunc('month', ts)::DATE AS month, feature, count(*) AS examples, avg(value) AS mean_value,
           stddev_samp(value) AS sd_value
    FROM examples UNPIVOT (value FOR feature IN (price_avg, price_change, moving_avg, volatility))
    GROUP BY ALL
)
SELECT this.*, (this.mean_value - earlier.mean_value) / earlier.sd_value AS mean_shift,
       this.sd_value / earlier.sd_value AS sd_ratio
FROM monthly this
LEFT JOIN monthly earlier
       ON earlier.symbol = this.symbol AND earlier.feature = this.feature
      AND earlier.month + INTERVAL 1 MONTH = this.month AND earlier.sd_value >= 1e-12
