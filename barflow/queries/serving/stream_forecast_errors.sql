WITH {{points}}
SELECT pred.seq AS pred_seq, actual.seq AS real_seq, symbol, ts, pred."close" AS pred_close,
       actual."close" AS real_close, pred_close - real_close AS error, pred_seq < real_seq AS in_time
FROM valid_puts pred JOIN valid_puts actual USING (symbol, ts)
WHERE pred.series = 'pred' AND actual.series = 'real'
  AND abs(epoch_us(pred.written_at) - epoch_us(actual.written_at)) <= 600000000
