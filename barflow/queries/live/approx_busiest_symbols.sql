WITH counts AS (
    SELECT arrived_at::DATE AS day, coalesce(symbol, 'UNKEYED') AS symbol, count(*) AS messages
    FROM tick_messages
    GROUP BY ALL
)
SELECT *, sum(messages) OVER (PARTITION BY day)::BIGINT AS day_messages FROM counts QUALIFY 50 * messages >= day_messages
