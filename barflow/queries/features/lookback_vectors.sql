WITH {{complete_bars}},
{{clean_bars}},
windows AS (
    SELECT symbol, ts, list("close") OVER (history ROWS 31 PRECEDING) AS closes,
           lead("close") OVER history AS future_close
    FROM clean_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts,
       closes[1] AS x0, closes[2] AS x1, closes[3] AS x2, closes[4] AS x3,
       closes[5] AS x4, closes[6] AS x5, closes[7] AS x6, closes[8] AS x7,
       closes[9] AS x8, closes[10] AS x9, closes[11] AS x10, closes[12] AS x11,
       closes[13] AS x12, closes[14] AS x13, closes[15] AS x14, closes[16] AS x15,
       closes[17] AS x16, closes[18] AS x17, closes[19] AS x18, closes[20] AS x19,
       closes[21] AS x20, closes[22] AS x21, closes[23] AS x22, closes[24] AS x23,
       closes[25] AS x24, closes[26] AS x25, closes[27] AS x26, closes[28] AS x27,
       closes[29] AS x28, closes[30] AS x29, closes[31] AS x30, closes[32] AS x31,
       future_close
FROM windows
WHERE len(closes) = 32
