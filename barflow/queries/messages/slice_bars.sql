SELECT row_number() OVER (ORDER BY ts, symbol) - 1 AS row_idx, *
FROM stored_bars
QUALIFY row_idx // 1440 = count(*) OVER () // 2880
