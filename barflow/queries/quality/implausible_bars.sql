WITH checked AS (
    SELECT symbol, ts,
           unnest([
               CASE WHEN "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0 THEN 'price_not_positive' END,
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN high >= low AND ("open" NOT BETWEEN low AND high OR "close" NOT BETWEEN low AND high)
                    THEN 'outside_range' END,
               CASE WHEN volume < 0 THEN 'negative_volume' END
           ]) AS problem,
           "open", high, low, "close", volume
    FROM stored_bars
)
SELECT * FROM checked WHERE problem IS NOT NULL
