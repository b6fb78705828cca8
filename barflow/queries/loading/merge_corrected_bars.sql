WITH {{complete_bars}},
incoming AS (
    SELECT * EXCLUDE (landed_at)
    FROM complete_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY landed_at DESC, "open", high, low, "close", volume) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored_bars)
SELECT *, 'kept' AS outcome FROM stored_bars ANTI JOIN changed USING (symbol, ts)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stored_bars USING (symbol, ts)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN stored_bars USING (symbol, ts)
