"""Data quality checks for the batch layer and the live feed, and reconciliation between the two."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.common.scratch import materialize
from barflow.functions.arrays import array_sum, consecutive_runs
from barflow.functions.times import (
    DAY,
    MINUTE,
    day_of,
    exact_seconds_between,
    floor_timestamp,
    start_of_day,
    minute_of_day,
    add_seconds,
    seconds_between,
)
from barflow.operators.activity import tick_candles
from barflow.operators.cleaning import is_complete
from barflow.operators.sequences import (
    with_preceding_max,
    with_trailing_closes,
    with_day,
)
from barflow.operators.series import valid_puts
from barflow.schemas import PRICE_COLUMNS, REAL, OHLCV_COLUMNS


def audit_load(bars: DataFrame) -> DataFrame:
    """Count raw, incomplete, duplicate, clean, conflicting and late bars, and missing minutes, per symbol and day.

    A row with a null timestamp is attributed to the day before it was loaded.
    """
    complete = F.col("complete")
    load_date = day_of("landed_at")
    flagged = bars.withColumns(
        {
            "day": F.coalesce(day_of("ts"), F.date_sub(load_date, 1)),
            "complete": is_complete(),
        }
    )
    conflict_checks = (
        F.min(F.when(complete, F.col(c))) < F.max(F.when(complete, F.col(c)))
        for c in OHLCV_COLUMNS
    )
    timestamp_stats = flagged.groupBy("symbol", "day", "ts").agg(
        F.count("*").alias("rows"),
        F.count_if(complete).alias("usable"),
        F.greatest(*conflict_checks).alias("conflicts"),
        F.count_if(F.datediff(load_date, "day") >= 2).alias("late"),
    )
    is_clean = F.col("usable") > 0
    covered_minutes = F.size(F.collect_set(F.when(is_clean, minute_of_day("ts"))))
    return timestamp_stats.groupBy("symbol", "day").agg(
        F.sum("rows").alias("raw_rows"),
        (F.sum("rows") - F.sum("usable")).alias("incomplete_rows"),
        (F.sum("usable") - F.count_if(is_clean)).alias("surplus_rows"),
        F.count_if(is_clean).alias("clean_bars"),
        F.count_if("conflicts").alias("conflicting_bars"),
        (DAY // MINUTE - covered_minutes).cast("bigint").alias("missing_minutes"),
        F.sum("late").alias("late_rows"),
    )


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation rule, with the rule name in `problem`."""
    low, high = F.col("low"), F.col("high")
    rules = {
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low)
        & ((F.least("open", "close") < low) | (F.greatest("open", "close") > high)),
        "negative_volume": F.col("volume") < 0,
    }
    violations = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    invalid_bars = bars.filter(F.greatest(*rules.values())).select(
        "symbol", "ts", violations.alias("problem"), *OHLCV_COLUMNS
    )
    return invalid_bars.filter(F.col("problem").isNotNull())


def find_price_spikes(
    bars: DataFrame,
    min_move_multiple: float = 5,
    min_price_fraction: float = 0.01,
    window_size: int = 32,
) -> DataFrame:
    """Find bars whose close spikes above or below both adjacent closes.

    The overshoot must exceed both `min_move_multiple` times the mean absolute move and `min_price_fraction` of the
    previous close. Adjacent bars are matched across gaps and midnight. The mean covers up to `window_size` moves
    ending at the next bar and excludes the current bar, so that a spike never inflates its own threshold.
    """
    windowed = with_trailing_closes(
        with_day(bars.select("symbol", "ts", "close")), window_size + 1
    )
    windowed = windowed.filter((F.size("closes") > 1) & F.col("next").isNotNull())
    move_count = F.size("closes") - 1
    close = F.col("close")
    neighbours = {
        "close_before": F.try_element_at("closes", F.lit(-2)),
        "close_after": F.col("next.close"),
    }
    overshoot = F.greatest(
        close - F.greatest(*neighbours), F.least(*neighbours) - close
    )
    next_closes = F.array_append(
        F.slice("closes", 2, move_count - 1), F.col("close_after")
    )
    abs_moves = F.zip_with(
        F.slice("closes", 1, move_count),
        next_closes,
        lambda prev, curr: F.abs(curr - prev),
    )
    candidates = windowed.withColumns(neighbours).filter(
        overshoot > min_price_fraction * F.abs("close_before")
    )
    return (
        with_columns_evaluated_once(
            candidates, mean_move=array_sum(abs_moves) / move_count
        )
        .filter(overshoot > min_move_multiple * F.col("mean_move"))
        .select("symbol", "ts", "close", *neighbours, "mean_move")
    )


def find_stale_prices(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Find intraday runs of at least `min_bars` consecutive bars with an identical close."""
    day_window = Window.partitionBy("symbol", "day").orderBy("ts")
    runs = (
        with_day(bars)
        .withColumn("moved", F.col("close") != F.lag("close").over(day_window))
        .withColumn("run", F.count_if("moved").over(day_window))
        .groupBy("symbol", "day", "run", "close")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("bars"),
        )
    )
    return runs.filter(F.col("bars") >= min_bars).select(
        "symbol", "first_ts", "last_ts", "bars", "close"
    )


def build_backfill_bars(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build minute bars from live ticks, including late arrivals, for minutes in which a symbol has no stored bar."""
    existing_minutes = bars.select(
        "symbol", floor_timestamp("ts", MINUTE).alias("start_ts")
    )
    missing_bars = tick_candles(ticks, MINUTE).join(
        existing_minutes, ["symbol", "start_ts"], "left_anti"
    )
    return missing_bars.select(
        "symbol", F.col("start_ts").alias("ts"), *PRICE_COLUMNS, "ticks"
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find each range of missing minutes between a symbol's consecutive bars."""
    covered_minutes = F.sort_array(F.collect_set(minute_of_day("ts")))
    daily_coverage = (
        with_day(bars).groupBy("symbol", "day").agg(covered_minutes.alias("minutes"))
    )

    def minute_to_ts(minute: Column) -> Column:
        return add_seconds(start_of_day("day"), minute * MINUTE)

    previous_day_last_ts = F.lag(minute_to_ts(F.array_max("runs.high"))).over(
        Window.partitionBy("symbol").orderBy("day")
    )
    gap_bounds = daily_coverage.select(
        "symbol", "day", consecutive_runs("minutes").alias("runs")
    ).select(
        "symbol",
        F.concat(
            F.array(previous_day_last_ts), F.transform("runs.high", minute_to_ts)
        ).alias("before"),
        F.transform("runs.low", minute_to_ts).alias("after"),
    )
    gaps = gap_bounds.select(
        "symbol", F.inline(F.arrays_zip("before", "after"))
    ).select(
        "symbol",
        add_seconds("before", MINUTE).alias("gap_start"),
        add_seconds("after", -MINUTE).alias("gap_end"),
        (F.floor(seconds_between("before", "after") / MINUTE) - 1).alias(
            "missing_minutes"
        ),
    )
    return gaps.filter(F.col("missing_minutes") > 0)


def feed_health(decoded_messages: DataFrame) -> DataFrame:
    """Count rejected, duplicate, out-of-order and in-order messages per symbol and arrival day.

    Only the first tick for a timestamp can be in order, and only if no tick with a later timestamp arrived before it.
    Duplicates are therefore pre-aggregated, reducing the check to a running minimum of `seq` by descending timestamp.
    """
    message_counts = materialize(
        decoded_messages.groupBy("symbol", "ts", day_of("arrived_at").alias("day")).agg(
            F.count("*").alias("copies"),
            F.min("seq").alias("seq"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    # Rejected messages have a null timestamp. Put them in the last block so they never sort before a valid tick.
    reverse_blocks = message_counts.withColumn(
        "block", F.coalesce(-F.unix_date(day_of("ts")), F.lit(2**31 - 1))
    )
    order = [F.desc("ts"), "seq"]
    is_duplicate = (
        F.lag("ts")
        .over(Window.partitionBy("symbol", "block").orderBy(*order))
        .eqNullSafe(F.col("ts"))
    )
    flagged = with_preceding_max(
        reverse_blocks.withColumn("seen", is_duplicate),
        F.bitwise_not("seq"),
        order,
        "rival",
        "block",
    )
    is_tick = F.col("ts").isNotNull()
    is_first = is_tick & ~F.col("seen")
    is_out_of_order = F.coalesce(F.bitwise_not("rival") < F.col("seq"), F.lit(False))
    tick_count = F.sum(F.when(is_tick, F.col("copies")).otherwise(0))
    return flagged.groupBy("symbol", "day").agg(
        F.sum("copies").alias("messages"),
        (F.sum("copies") - tick_count).alias("rejected"),
        (tick_count - F.count_if(is_first)).alias("repeated"),
        F.count_if(is_first & is_out_of_order).alias("out_of_order"),
        F.count_if(is_first & ~is_out_of_order).alias("in_order"),
        F.max(exact_seconds_between("ts", "arrived_at")).alias("max_lag_seconds"),
    )


def reconcile(bars: DataFrame, puts: DataFrame) -> DataFrame:
    """Count the stored closes and served real prices that match, differ or are unmatched, per symbol and day."""
    batch_prices = bars.select("symbol", "ts", F.col("close").alias("stored"))
    stream_prices = (
        valid_puts(puts)
        .filter(F.col("series") == REAL)
        .select("symbol", "ts", "close", "seq")
    )
    prices = (
        batch_prices.unionByName(stream_prices, allowMissingColumns=True)
        .groupBy("symbol", "ts")
        .agg(F.max("stored").alias("batch"), F.max_by("close", "seq").alias("stream"))
    )
    batch_close = F.col("batch")
    stream_close = F.col("stream")
    return prices.groupBy("symbol", day_of("ts").alias("day")).agg(
        F.count_if(batch_close == stream_close).alias("agreeing"),
        F.count_if(batch_close != stream_close).alias("differing"),
        F.count_if(stream_close.isNull()).alias("batch_only"),
        F.count_if(batch_close.isNull()).alias("stream_only"),
        F.max(F.abs(batch_close - stream_close)).alias("max_difference"),
    )
