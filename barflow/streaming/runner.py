"""Run streaming queries with idempotent micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.batch_log import BatchLog
from barflow.sources.feeds import Feed


def run_stream(
    stream: DataFrame,
    feed: Feed,
    output: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `handle` with each micro-batch and its ID until the feed is drained. Polling feeds run until stopped."""
    trigger = (
        {"processingTime": feed.poll_every}
        if feed.poll_every
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    query = writer.foreachBatch(handle).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_aggregate(
    aggregate_df: DataFrame, feed: Feed, output: str, table: BatchLog
) -> BatchLog:
    """Maintain a streaming aggregation in Spark's state store and write the rows updated by each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch is not written again, but the state store advances only if the batch is computed.
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        table.write(
            batch_df.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id
        )

    run_stream(aggregate_df, feed, output, process_batch, mode="update")
    return table
