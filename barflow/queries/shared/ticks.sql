ticks AS (
    SELECT seq, symbol, ts, "close", arrived_at FROM decoded_messages WHERE ts IS NOT NULL AND "close" IS NOT NULL
)
