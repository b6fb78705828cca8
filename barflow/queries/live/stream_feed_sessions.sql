WITH arrivals AS (SELECT coalesce(symbol, 'UNKEYED') AS symbol, arrived_at FROM tick_messages),
silences AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY symbol ORDER BY arrived_at) + INTERVAL 5 MINUTE AS breaks
    FROM arrivals
),
sessions AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY symbol ORDER BY arrived_at) AS number FROM silences)
SELECT symbol, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS messages
FROM sessions
GROUP BY symbol, number
