WITH {{points}}
SELECT *, pred_close - real_close AS error FROM real_points FULL JOIN pred_points USING (symbol, ts)
