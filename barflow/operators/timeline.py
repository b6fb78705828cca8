"""Time bounds, alignment and merging of historical and live data, and exact ranking by timestamp."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import (
    DAY,
    MINUTE,
    day_of,
    timestamp_ntz_literal,
    add_seconds,
    seconds_between,
)
from barflow.schemas import BATCH_ROWS


def compute_time_bounds(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the row count and time range of both sources per symbol.

    `seam_seconds` is the gap from the last historical row to the first tick.
    """

    def aggregate_bounds(df: DataFrame, prefix: str) -> DataFrame:
        timestamped = df.filter(F.col("ts").isNotNull())
        return timestamped.groupBy("symbol").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.min("ts").alias(f"{prefix}_first"),
            F.max("ts").alias(f"{prefix}_last"),
        )

    joined = aggregate_bounds(history, "history").join(
        aggregate_bounds(ticks, "tick"), "symbol", "full"
    )
    bounds = joined.fillna(0, ["history_rows", "tick_rows"])
    return bounds.withColumn(
        "seam_seconds", seconds_between("history_last", "tick_first")
    )


def rebase_timestamps(
    history: DataFrame, ticks: DataFrame, anchor: datetime
) -> DataFrame:
    """Shift each symbol's history to end at `anchor` and its ticks to start a minute later, keeping all gaps."""

    def shift_timestamps(
        df: DataFrame, origin: str, offset_seconds: Column
    ) -> DataFrame:
        df = df.select("symbol", "ts", "close")
        offsets = materialize(
            df.groupBy("symbol").agg(
                offset_seconds.alias("shift"), F.count("*").alias("count")
            )
        )
        return salted_join(df, offsets, ["symbol"], counts=offsets).select(
            F.lit(origin).alias("origin"),
            "symbol",
            F.col("ts").alias("old_ts"),
            add_seconds("ts", F.col("shift")).alias("new_ts"),
            "close",
        )

    history_offset = seconds_between(F.max("ts"), timestamp_ntz_literal(anchor))
    tick_offset = seconds_between(F.min("ts"), timestamp_ntz_literal(anchor)) + MINUTE
    return shift_timestamps(history, "history", history_offset).unionByName(
        shift_timestamps(ticks, "stream", tick_offset)
    )


def merge_prices(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one price per symbol and timestamp, preferring the stored bar and falling back to the latest tick."""
    batch_prices = bars.select("symbol", "ts", F.col("close").alias("stored"))
    all_prices = batch_prices.unionByName(
        ticks.select("symbol", "ts", "close", "seq"), allowMissingColumns=True
    )
    return all_prices.groupBy("symbol", "ts").agg(
        F.coalesce(F.max("stored"), F.max_by("close", "seq")).alias("close"),
        F.when(F.max("stored").isNull(), "stream").otherwise("batch").alias("origin"),
    )


class RankLocation(NamedTuple):
    ts: datetime
    rows_before: int  # number of rows with an earlier timestamp


class TimeRanks:
    """Exact rank lookup by `ts` without a global sort, using row counts per day, then per second of the target day."""

    def __init__(self, df: DataFrame):
        self._rows = df
        self._per_day = sorted(df.groupBy(day_of("ts")).count().collect())
        self.total = sum(count for _, count in self._per_day)

    def locate(self, rank: int) -> RankLocation:
        """Return the timestamp at zero-based `rank` and the number of rows with an earlier timestamp."""
        day, rows_before_day = self._bucket_at(self._per_day, rank)
        day_rows = self._rows.filter(
            (F.col("ts") >= timestamp_ntz_literal(day))
            & (F.col("ts") < add_seconds(timestamp_ntz_literal(day), DAY))
        )
        ts, offset_in_day = self._bucket_at(
            sorted(day_rows.groupBy("ts").count().collect()), rank - rows_before_day
        )
        return RankLocation(ts, rows_before_day + offset_in_day)

    @staticmethod
    def _bucket_at(bucket_counts: list[tuple], rank: int) -> tuple:
        rows_before = 0
        for bucket, count in bucket_counts:
            if 0 <= rank - rows_before < count:
                return bucket, rows_before
            rows_before += count
        raise IndexError(f"No row has rank {rank}.")


def slice_at(bars: DataFrame, cursor: int, size: int = BATCH_ROWS) -> DataFrame:
    """Return up to `size` bars starting at offset `cursor`, ordered by timestamp and symbol and indexed by `row_idx`.

    Only the slice's time range is read and sorted, regardless of the offset.
    """
    ranks = TimeRanks(bars)
    if cursor >= ranks.total:
        return bars.limit(0).select(F.lit(None).cast("bigint").alias("row_idx"), "*")
    first = ranks.locate(cursor)
    last = ranks.locate(min(cursor + size, ranks.total) - 1)
    bars_in_range = bars.filter(
        F.col("ts").between(
            timestamp_ntz_literal(first.ts), timestamp_ntz_literal(last.ts)
        )
    )
    batch = (
        bars_in_range.orderBy("ts", "symbol")
        .offset(cursor - first.rows_before)
        .limit(size)
    )
    row_number = F.row_number().over(Window.orderBy("ts", "symbol")).cast("bigint")
    return batch.select((row_number + cursor - 1).alias("row_idx"), "*")
