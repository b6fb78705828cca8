WITH {{decoded_messages}},
{{ticks}},
{{stored_days}},
{{examples}}
SELECT seq, tick.symbol, tick.ts, tick."close", bar.ts AS bar_ts, price_avg, price_change, moving_avg, volatility
FROM ticks tick
ASOF LEFT JOIN featured bar ON tick.symbol = bar.symbol AND tick.ts - INTERVAL 1 MINUTE >= bar.ts
