complete_bars AS (
    SELECT * FROM raw_bars
    WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close")
      AND isfinite(volume)
)
