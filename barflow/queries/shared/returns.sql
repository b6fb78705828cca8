returns AS (
    SELECT bar.symbol, bar.ts, ln(bar."close" / earlier."close") AS r
    FROM stored_bars bar
    JOIN stored_bars earlier ON earlier.symbol = bar.symbol AND earlier.ts = bar.ts - INTERVAL 1 MINUTE
    WHERE bar."close" > 0 AND earlier."close" > 0
)
