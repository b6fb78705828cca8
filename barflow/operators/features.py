"""Model inputs derived from clean bars: four rolling features, lookback windows and the next-close label."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.common.skew import SALT, salt_hot_keys
from barflow.functions.times import (
    MINUTE,
    day_of,
    month_of,
    add_seconds,
    seconds_between,
)
from barflow.operators.sequences import (
    time_range_window,
    with_time_range_columns,
    with_trailing_closes,
    value_at_offset,
    with_day,
)
from barflow.schemas import FEATURE_COLUMNS, HORIZON_SECONDS, LABEL_COLUMN, LOOKBACK

FRAME_BARS = 6


def _features_over(frame: WindowSpec) -> dict[str, Column]:
    return {
        "price_avg": (F.col("high") + F.col("low")) / 2,
        "price_change": F.col("close") - F.col("open"),
        "moving_avg": F.avg("close").over(frame),
        "volatility": F.stddev_samp("close").over(frame),
    }


def _features_and_label(window: WindowSpec, frame_bars: int) -> dict[str, Column]:
    label_columns = {
        LABEL_COLUMN: F.lead("close").over(window),
        "label_ts": F.lead("ts").over(window),
    }
    return _features_over(window.rowsBetween(1 - frame_bars, 0)) | label_columns


def with_features(bars: DataFrame, frame_bars: int = FRAME_BARS) -> DataFrame:
    """Add the four features, the label and its timestamp `label_ts`. Window frames are row-based and reset each `day`.

    Bars from a lake file keep the file's `day`; otherwise it is derived from `ts`.
    """
    if "day" not in bars.columns:
        bars = with_day(bars)
    return bars.withColumns(
        _features_and_label(
            Window.partitionBy("symbol", "day").orderBy("ts"), frame_bars
        )
    )


def feature_rows(bars: DataFrame, frame_bars: int = FRAME_BARS) -> DataFrame:
    """Build training examples, excluding each day's first bar (no volatility) and last bar (no label)."""
    return with_features(bars, frame_bars).filter(
        F.col("volatility").isNotNull() & F.col(LABEL_COLUMN).isNotNull()
    )


def file_feature_rows(bars: DataFrame, frame_bars: int = FRAME_BARS) -> DataFrame:
    """Compute the same result as `feature_rows` for bars whose `day` comes from a lake file and may span many dates.

    Bars whose frame and label fall within their own date are computed in that date's partition. Only the few bars at
    date boundaries are shuffled by file.
    """
    date_window = Window.partitionBy("symbol", "day", "date").orderBy("ts")
    row_number = F.row_number().over(date_window)
    flags = {
        "settled": (row_number >= frame_bars)
        & F.lead("ts").over(date_window).isNotNull(),
        "edge": (row_number <= frame_bars)
        | F.lead("ts", frame_bars).over(date_window).isNull(),
    }
    flagged = bars.withColumn("date", day_of("ts")).withColumns(flags)
    interior_rows = flagged.withColumns(
        _features_and_label(date_window, frame_bars)
    ).filter("settled")
    return interior_rows.unionByName(
        feature_rows(flagged.filter("edge"), frame_bars).filter("NOT settled")
    ).drop("date", *flags)


def continuous_features(bars: DataFrame, frame_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute features over time-based frames that can span midnight.

    The label is the close exactly one forecast horizon ahead.
    """
    frame = time_range_window(-frame_seconds, 0)
    columns = {"frame_bars": F.count("*").over(frame), **_features_over(frame)}
    columns[LABEL_COLUMN] = value_at_offset("close", HORIZON_SECONDS)
    features = with_time_range_columns(
        bars, columns, before=frame_seconds, after=HORIZON_SECONDS
    )
    return features.select("symbol", "ts", "close", *columns)


def lookback_windows(bars: DataFrame, size: int = LOOKBACK) -> DataFrame:
    """Return each bar with a full window of its symbol's last `size` `closes`, plus the next close and `label_ts`."""
    windows = with_trailing_closes(
        with_day(bars.select("symbol", "ts", "close")), size
    ).filter(F.size("closes") == size)
    label_columns = F.col("next.close").alias(LABEL_COLUMN), F.col("next.ts").alias(
        "label_ts"
    )
    return windows.select("symbol", "ts", "closes", *label_columns)


def forecast_cases(bars: DataFrame, size: int = LOOKBACK) -> DataFrame:
    """Return each bar with `size` trailing `closes`, plus the `actual` close exactly one horizon later, if any."""
    actual = {"actual": value_at_offset("close", HORIZON_SECONDS)}
    with_actuals = with_time_range_columns(
        bars.select("symbol", "ts", "close"), actual, after=HORIZON_SECONDS
    )
    return (
        with_trailing_closes(with_actuals, size)
        .filter(F.size("closes") == size)
        .drop("day", "next")
    )


def join_features_as_of(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each tick to the `bar_ts` and features of its symbol's latest completed bar.

    Ticks and bars are unioned and sorted per symbol and day, and each partition is seeded with the last bar before
    that day. Skewed days are salted, with the day's bars replicated to every salt bucket.
    """
    day_key = ["symbol", "day"]
    keyed_ticks = ticks.withColumn("at", add_seconds("ts", -MINUTE)).withColumn(
        "day", day_of("at")
    )
    tick_counts = materialize(keyed_ticks.groupBy(*day_key).count())
    bar_features = with_features(bars).select(
        *day_key,
        F.struct(F.col("ts").alias("bar_ts"), *FEATURE_COLUMNS).alias("bar"),
        LABEL_COLUMN
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seed_bars = (
        bar_features.filter(F.col(LABEL_COLUMN).isNull())
        .unionByName(tick_counts, allowMissingColumns=True)
        .withColumn("bar", F.max("bar").over(prior_days_window))
        .filter(F.col("count").isNotNull() & F.col("bar").isNotNull())
    )
    candidates = bar_features.select(*day_key, "bar").unionByName(
        seed_bars.select(*day_key, "bar")
    )
    keyed_ticks, candidates = salt_hot_keys(
        keyed_ticks,
        candidates.withColumn("at", F.col("bar.bar_ts")),
        day_key,
        tick_counts,
    )
    combined = keyed_ticks.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_tick", F.col("bar").isNull()
    )
    fill_window = (
        Window.partitionBy(*day_key, SALT)
        .orderBy("at", "is_tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "bar", F.last("bar", ignorenulls=True).over(fill_window)
    )
    return forward_filled.filter("is_tick").select(*ticks.columns, "bar.*")


def label_horizons(examples: DataFrame) -> DataFrame:
    """Count next-bar labels that are exactly, less than or more than one horizon ahead, per symbol and month."""
    horizon = seconds_between("ts", "label_ts")
    return examples.groupBy("symbol", month_of("ts").alias("month")).agg(
        F.count("*").alias("examples"),
        F.count_if(horizon == HORIZON_SECONDS).alias("on_time"),
        F.count_if(horizon < HORIZON_SECONDS).alias("too_near"),
        F.count_if(horizon > HORIZON_SECONDS).alias("too_far"),
        F.max(horizon).alias("max_horizon_seconds"),
    )


def feature_drift(examples: DataFrame, min_stddev: float = 1e-12) -> DataFrame:
    """Compare each feature's monthly mean and standard deviation with the previous calendar month's, per symbol."""

    def compute_moments(name: str) -> Column:
        is_constant = (F.count("*") > 1) & (F.min(name) == F.max(name))
        stddev = F.when(is_constant, 0.0).otherwise(F.stddev_samp(name))
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean_value"),
            stddev.alias("sd_value"),
        )

    monthly_stats = (
        examples.groupBy("symbol", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("examples"),
            F.array(*map(compute_moments, FEATURE_COLUMNS)).alias("moments"),
        )
        .select("symbol", "month", "examples", F.inline("moments"))
    )
    window = Window.partitionBy("symbol", "feature").orderBy("month")
    previous = F.col("before")
    is_comparable = (F.add_months(previous["month"], 1) == F.col("month")) & (
        previous["sd_value"] >= min_stddev
    )
    previous_stddev = F.when(is_comparable, previous["sd_value"])
    return monthly_stats.withColumn(
        "before", F.lag(F.struct("month", "mean_value", "sd_value")).over(window)
    ).select(
        "symbol",
        "month",
        "feature",
        "examples",
        "mean_value",
        "sd_value",
        ((F.col("mean_value") - previous["mean_value"]) / previous_stddev).alias(
            "mean_shift"
        ),
        (F.col("sd_value") / previous_stddev).alias("sd_ratio"),
    )
