WITH {{envelope_bars}},
dated AS (SELECT seq, symbol, arg_max(ts, row_idx)::DATE AS day FROM envelope_bars WHERE ts IS NOT NULL GROUP BY ALL),
landed AS (SELECT min(seq) AS seq, day FROM dated GROUP BY symbol, day),
clean_bars AS (
    SELECT symbol, day, ts, "open", high, low, "close", volume
    FROM envelope_bars JOIN landed USING (seq)
    WHERE ts IS NOT NULL AND "open" + high + low + "close" + volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, ts ORDER BY "open", high, low, "close", volume) = 1
),
{{examples}}
SELECT * EXCLUDE (label_ts) FROM examples
