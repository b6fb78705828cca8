WITH {{envelope_bars}},
received AS (SELECT DISTINCT symbol, row_idx FROM envelope_bars)
SELECT symbol, lag(row_idx, 1, -1) OVER (PARTITION BY symbol ORDER BY row_idx) + 1 AS first_index,
       row_idx - 1 AS last_index, row_idx - first_index AS missing_rows
FROM received
QUALIFY missing_rows > 0
