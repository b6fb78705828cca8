WITH first_puts AS (
    SELECT * FROM series_puts
    WHERE ts IS NOT NULL AND isfinite("close")
    QUALIFY row_number() OVER (PARTITION BY series, symbol, ts ORDER BY seq) = 1
),
trades AS (
    SELECT pred.symbol, pred.ts, pred."close" > base."close" AS is_held, ln(actual."close" / base."close") AS change,
           CASE WHEN is_held THEN change ELSE 0 END AS earned
    FROM first_puts pred
    JOIN first_puts actual ON actual.symbol = pred.symbol AND actual.ts = pred.ts
    JOIN first_puts base ON base.symbol = pred.symbol AND base.ts = pred.ts - INTERVAL 1 MINUTE
    WHERE (pred.series, actual.series, base.series) = ('pred', 'real', 'real')
      AND actual."close" > 0 AND base."close" > 0 AND actual.seq > greatest(pred.seq, base.seq)
),
totals AS (SELECT *, sum(earned) OVER (PARTITION BY symbol ORDER BY ts) AS total FROM trades),
falls AS (SELECT *, greatest(max(total) OVER (PARTITION BY symbol ORDER BY ts), 0) - total AS fall FROM totals)
SELECT symbol, ts::DATE AS day, count(*) AS cases, count(*) FILTER (is_held) AS held,
       sum(earned) AS strategy_return, sum(change) AS benchmark_return, arg_max(total, ts) AS total_return,
       max(max(fall)) OVER (PARTITION BY symbol ORDER BY ts::DATE) AS max_drawdown
FROM falls
GROUP BY symbol, ts::DATE
