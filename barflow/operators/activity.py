"""Live feed aggregations. Partial results are mergeable, so a stream can build them incrementally per micro-batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.skew import salted_join
from barflow.functions.times import (
    HOUR,
    MINUTE,
    day_of,
    epoch_seconds,
    exact_seconds_between,
    floor_timestamp,
    add_seconds,
)
from barflow.schemas import PRED, REAL

LAG_SKETCH_SIZE = 16_384  # A KLL sketch of this size has a rank error of about 0.02%


def tick_candles(
    ticks: DataFrame, interval_seconds: int, grace_seconds: int | None = None
) -> DataFrame:
    """Aggregate ticks into event-time candles.

    If `grace_seconds` is set, drop late ticks that arrived at least that long after their candle ended.
    """
    bucketed = ticks.withColumn("start_ts", floor_timestamp("ts", interval_seconds))
    if grace_seconds is not None:
        bucketed = bucketed.filter(
            F.col("arrived_at")
            < add_seconds("start_ts", interval_seconds + grace_seconds)
        )
    tick = F.struct("ts", "seq", "close")
    close = F.col("close")
    candle_columns = {
        "first_tick": tick,
        "last_tick": tick,
        "high": close,
        "low": close,
        "ticks": F.lit(1),
    }
    return merge_candles(bucketed.withColumns(candle_columns))


def merge_candles(candles: DataFrame) -> DataFrame:
    merged = candles.groupBy("symbol", "start_ts").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("ticks").alias("ticks"),
    )
    return merged.withColumns(
        {"open": F.col("first_tick.close"), "close": F.col("last_tick.close")}
    )


def feed_sessions(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each symbol's messages by arrival time, splitting on gaps longer than `gap_seconds`.

    Messages in a time bucket of that length always share a session, so each bucket is pre-aggregated to one row.
    """
    partial_sessions = messages.groupBy(
        "symbol", floor_timestamp("arrived_at", gap_seconds).alias("period")
    ).agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("ended_at"),
        F.count("*").alias("messages"),
    )
    return merge_sessions(partial_sessions, gap_seconds)


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge sessions that overlap or are at most `gap_seconds` apart, first within each day and then across days."""

    def merge_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "breaks",
                F.col("started_at") > add_seconds(max_previous_end, gap_seconds),
            )
            .withColumn("session", F.count_if("breaks").over(window))
            .groupBy(*keys, "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("messages").alias("messages"),
            )
            .select("symbol", "started_at", "ended_at", "messages")
        )

    return merge_by_keys(
        merge_by_keys(
            sessions.withColumn("day", day_of("started_at")), ["symbol", "day"]
        ),
        ["symbol"],
    )


def hourly_lags(ticks: DataFrame) -> DataFrame:
    """Compute a KLL sketch and percentiles of the lag in seconds from event time to arrival, per arrival hour."""
    lags = ticks.select(
        floor_timestamp("arrived_at", HOUR).alias("hour_start"),
        exact_seconds_between("ts", "arrived_at").alias("lag"),
    )
    aggregates = F.count("*").alias("ticks"), F.max("lag").alias("max_lag")
    sketch = F.kll_sketch_agg_double("lag", LAG_SKETCH_SIZE).alias("sketch")
    return _with_percentiles(lags.groupBy("hour_start").agg(*aggregates, sketch))


def merge_lags(hours: DataFrame) -> DataFrame:
    aggregates = F.sum("ticks").alias("ticks"), F.max("max_lag").alias("max_lag")
    sketch = F.kll_merge_agg_double("sketch", LAG_SKETCH_SIZE).alias("sketch")
    return _with_percentiles(hours.groupBy("hour_start").agg(*aggregates, sketch))


def merge_traffic(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "symbol").agg(F.sum("messages").alias("messages"))


def filter_heavy_hitters(counts: DataFrame, min_percent: float = 2) -> DataFrame:
    """Keep the symbols whose daily `messages` are at least `min_percent` percent of the day's total, `day_messages`."""
    daily_totals = counts.groupBy("day").agg(F.sum("messages").alias("day_messages"))
    with_totals = counts.join(daily_totals, "day")
    return with_totals.filter(
        F.col("messages") * 100 >= F.col("day_messages") * min_percent
    )


def match_forecasts(puts: DataFrame, tolerance_seconds: int = 10 * MINUTE) -> DataFrame:
    """Join predicted and real puts on symbol and timestamp, if written within `tolerance_seconds` and either `is_new`.

    The join key includes the write hour, so replays of the same point written far apart are never compared.
    """

    def get_hour_bucket(offset_seconds: int) -> Column:
        return F.floor(epoch_seconds(add_seconds("written_at", offset_seconds)) / HOUR)

    def select_series(series: str, hour_bucket: Column) -> DataFrame:
        put = F.struct("seq", "close", "written_at", "is_new").alias(series)
        return puts.filter(F.col("series") == series).select(
            "symbol", "ts", put, hour_bucket.alias("hour")
        )

    real_puts = select_series(REAL, get_hour_bucket(0))
    pred_puts = select_series(
        PRED,
        F.explode(
            F.sequence(
                get_hour_bucket(-tolerance_seconds), get_hour_bucket(tolerance_seconds)
            )
        ),
    )
    real, pred = F.col(REAL), F.col(PRED)
    within_tolerance = real["written_at"].between(
        add_seconds(pred["written_at"], -tolerance_seconds),
        add_seconds(pred["written_at"], tolerance_seconds),
    )
    return (
        salted_join(real_puts, pred_puts, ["symbol", "ts", "hour"])
        .filter(within_tolerance & (real["is_new"] | pred["is_new"]))
        .select(
            pred["seq"].alias("pred_seq"),
            real["seq"].alias("real_seq"),
            "symbol",
            "ts",
            pred["close"].alias("pred_close"),
            real["close"].alias("real_close"),
            (pred["close"] - real["close"]).alias("error"),
            (pred["seq"] < real["seq"]).alias("in_time"),
        )
    )


def _with_percentiles(hours: DataFrame) -> DataFrame:
    percentiles = {
        f"p{n}": F.kll_sketch_get_quantile_double("sketch", F.lit(n / 100))
        for n in (50, 95, 99)
    }
    return hours.withColumns(percentiles)
