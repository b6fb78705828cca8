"""Lookback windows of each symbol's most recent closes on the live feed, in arrival order.

`applyInPandasWithState` would send all of a symbol's ticks through one Python task, so a skewed symbol would bottleneck
every micro-batch. Instead, the state is a table of each symbol's latest ticks, which is prepended to the new ticks.
Windows are built by the same block-wise operator as in batch jobs, which spreads a skewed symbol across tasks. Each
micro-batch reads only the state buckets that contain its symbols, and writes only its own latest ticks.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.hints import repartition_across_cores
from barflow.common.scratch import cached
from barflow.operators.sequences import (
    with_arrival_block,
    with_preceding_max,
    top_per_group,
    with_trailing_closes,
)
from barflow.operators.ticks import valid_ticks
from barflow.sources.batch_log import BatchLog
from barflow.sources.feeds import Feed
from barflow.streaming.runner import run_stream

STATE_BUCKETS = 16
_STATE_SCHEMA = (
    "version bigint, seq bigint, symbol string, ts timestamp_ntz, close double"
)
_STATE_BLOCK = -1


@dataclass(frozen=True)
class TickBatch:
    id: int
    ticks: DataFrame  # valid ticks with an `accepted` flag
    windows: DataFrame  # accepted ticks with their `closes` array, which is shorter during warm-up


def open_state(
    spark: SparkSession, output: str, size: int = schemas.LOOKBACK
) -> BatchLog:
    """Open the latest ticks per symbol, ordered by `version` and `seq`. Version 0 is history; n + 1 is micro-batch n."""

    def compact_state(df: DataFrame) -> DataFrame:
        return top_per_group(
            df, ["symbol"], [F.desc("version"), F.desc("seq")], size, "recency"
        )

    return BatchLog(
        spark,
        f"{output}/last_ticks",
        _STATE_SCHEMA,
        compact_state,
        section=f"pmod(xxhash64(symbol), {STATE_BUCKETS})",
    )


def run_windows(
    messages: DataFrame,
    feed: Feed,
    output: str,
    write_batch: Callable[[TickBatch], None],
    size: int = schemas.LOOKBACK,
    drop_late: bool = False,
    history: DataFrame | None = None,
) -> None:
    """Build lookback windows for each micro-batch of a message stream and pass the result to `write_batch`.

    With `drop_late`, a tick is accepted only if its event time is later than all previous ones for its symbol.
    Bars passed as `history` seed the windows on the first run.
    """
    state = open_state(messages.sparkSession, output, size)

    def write_state(df: DataFrame, order: str, version: int) -> None:
        state.write(
            _last_rows(df, [order], size).withColumn(
                "version", F.lit(version).cast("bigint")
            ),
            version,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_version = state.next_id()
        if batch_id + 1 < next_version:
            return  # State is written last, so this micro-batch is already fully committed.
        with ExitStack() as stack:
            # Computing block boundaries samples the input, so parse and cache the ticks first.
            new_ticks = stack.enter_context(
                cached(valid_ticks(repartition_across_cores(batch_df)))
            )
            ticks, is_new = (
                with_arrival_block(new_ticks),
                F.col("block") != _STATE_BLOCK,
            )
            if next_version:
                state_df = state.read(state.sections_of(new_ticks)).join(
                    new_ticks.select("symbol").distinct(), "symbol"
                )
                prior_ticks = _last_rows(state_df, ["version", "seq"], size).withColumn(
                    "block", F.lit(_STATE_BLOCK)
                )
                ticks = ticks.unionByName(prior_ticks, allowMissingColumns=True)
            ticks = stack.enter_context(cached(ticks)).withColumn(
                "accepted", F.lit(True)
            )
            if drop_late:
                ticks = stack.enter_context(cached(_flag_accepted_ticks(ticks)))
            accepted_ticks = ticks.where("accepted")
            windows = (
                with_trailing_closes(accepted_ticks, size, order="seq", block="block")
                .where(is_new)
                .drop("block", "next")
            )
            write_batch(TickBatch(batch_id, ticks.where(is_new).drop("block"), windows))
            write_state(accepted_ticks.where(is_new), "seq", batch_id + 1)

    if history is not None:
        write_state(history, "ts", 0)
    run_stream(messages, feed, output, process_batch)


def _flag_accepted_ticks(ticks: DataFrame) -> DataFrame:
    ticks_with_max_ts = with_preceding_max(
        ticks, F.col("ts"), ["seq"], "newest", "block"
    )
    return ticks_with_max_ts.withColumn(
        "accepted", F.col("newest").isNull() | (F.col("ts") > F.col("newest"))
    ).drop("newest")


def _last_rows(df: DataFrame, order: list[str], size: int) -> DataFrame:
    """Return the last `size` rows per symbol. `seq` becomes a plain sort key so history and live ticks can be mixed."""
    latest_df = top_per_group(
        df, ["symbol"], [F.desc(name) for name in order], size, "recency"
    )
    return latest_df.select(
        (-F.col("recency")).cast("bigint").alias("seq"), "symbol", "ts", "close"
    )
