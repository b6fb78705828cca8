WITH {{decoded_messages}},
{{ticks}},
judged AS (
    SELECT seq, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS lag_seconds,
           CASE WHEN seq > min(seq) OVER (PARTITION BY symbol, ts) THEN 'repeated'
                WHEN ts < max(ts) OVER (PARTITION BY symbol ORDER BY seq) THEN 'out_of_order'
                ELSE 'in_order' END AS kind
    FROM ticks
)
SELECT symbol, arrived_at::DATE AS day, count(*) AS messages, count(*) FILTER (kind IS NULL) AS rejected,
       count(*) FILTER (kind = 'repeated') AS repeated, count(*) FILTER (kind = 'out_of_order') AS out_of_order,
       count(*) FILTER (kind = 'in_order') AS in_order, max(lag_seconds) AS max_lag_seconds
FROM decoded_messages LEFT JOIN judged USING (seq)
GROUP BY ALL
