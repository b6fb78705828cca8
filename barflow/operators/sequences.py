"""Ordered computations over a symbol's full history that avoid processing it in a single task.

Each history is split into blocks of bounded size. For bars, a block is one day (at most 86,400 distinct timestamps);
for messages, `with_arrival_block` assigns the blocks. Computation runs within each block, and only one small summary
per block goes through the window that propagates state between blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once, repartition_by_keys
from barflow.functions.arrays import last_elements
from barflow.functions.times import DAY, day_of, epoch_seconds, add_seconds

ARRIVAL_BLOCK_BITS = 15


def with_arrival_block(messages: DataFrame) -> DataFrame:
    """Add a `block` ID that increases with `seq` within each symbol, with at most 2**ARRIVAL_BLOCK_BITS rows per block.

    Range partitioning samples its bounds, so cache the result before reusing it.
    """
    sorted_messages = messages.repartitionByRange("symbol", "seq").sortWithinPartitions(
        "symbol", "seq"
    )
    return sorted_messages.withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), ARRIVAL_BLOCK_BITS)
    )


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of("ts"))


def join_summaries(
    blocks: DataFrame, summaries: DataFrame, block: str = "day"
) -> DataFrame:
    """Join one summary row to each block with a shuffle hash join, reusing the blocks' partitioning.

    Spark cannot estimate the size of collected arrays, so without the hint it may broadcast the blocks instead.
    """
    return blocks.join(summaries.hint("shuffle_hash"), ["symbol", block])


def with_row_index(bars: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index within each symbol, ordered by `ts`."""
    bars = _filter_non_null_keys(with_day(bars), "day")
    preceding_count = F.coalesce(
        F.sum("count").over(_preceding_rows_window(["symbol"], ["day"])), F.lit(0)
    )
    offsets = (
        bars.groupBy("symbol", "day")
        .count()
        .select("symbol", "day", preceding_count.alias("_offset"))
    )
    numbered = bars.withColumn(
        name, F.row_number().over(Window.partitionBy("symbol", "day").orderBy("ts"))
    )
    joined = join_summaries(numbered, offsets)
    return joined.withColumn(name, F.col("_offset") + F.col(name) - 1).drop(
        "_offset", "day"
    )


def with_preceding_max(
    df: DataFrame,
    value: Column,
    order: list[Column | str],
    name: str,
    block: str = "day",
) -> DataFrame:
    """Add the maximum `value` over the symbol's preceding rows, or null for its first row.

    Block values must be non-decreasing when rows are sorted by `order`.
    """
    df = _filter_non_null_keys(df, block)
    block_maxima = df.groupBy("symbol", block).agg(F.max(value).alias("_top"))
    preceding_maxima = block_maxima.select(
        "symbol",
        block,
        F.max("_top")
        .over(_preceding_rows_window(["symbol"], [block]))
        .alias("_carried"),
    )
    with_local_max = df.withColumn(
        name, F.max(value).over(_preceding_rows_window(["symbol", block], order))
    )
    return (
        join_summaries(with_local_max, preceding_maxima, block)
        .withColumn(name, F.greatest(name, "_carried"))
        .drop("_carried")
    )


def packed(df: DataFrame, order: str, block: str = "day") -> DataFrame:
    """Group by symbol and block, collecting the other columns into `rows`, an array of structs sorted by `order`."""
    return _collect_block_rows(
        repartition_by_keys(_filter_non_null_keys(df, block), "symbol", block),
        order,
        block,
    )


def with_trailing_closes(
    df: DataFrame, size: int, order: str = "ts", block: str = "day"
) -> DataFrame:
    """Add `closes`, the symbol's last `size` closes up to each row, oldest first, and `next`, the following row.

    `closes` is shorter for a symbol's first rows and `next` is null for its last row.
    """
    df = repartition_by_keys(_filter_non_null_keys(df, block), "symbol", block)
    next_rows = F.concat(F.slice("rows", 2, F.size("rows")), F.array("following"))
    blocks = join_summaries(
        _collect_block_rows(df, order, block),
        _block_boundary_context(df, size, order, block),
        block,
    )
    block_arrays = blocks.select(
        "symbol",
        block,
        F.concat("carried", "rows.close").alias("run"),
        F.size("carried").alias("offset"),
        F.arrays_zip(F.col("rows").alias("own"), next_rows.alias("next")).alias(
            "pairs"
        ),
    )
    exploded = block_arrays.select(
        "symbol",
        block,
        "run",
        "offset",
        F.posexplode_outer("pairs").alias("position", "pair"),
    )
    end = F.col("offset") + F.col("position") + 1
    length = F.least(end, F.lit(size))
    # Slice immediately after the explode so Spark does not copy the block's entire `run` array into every row.
    sliced = with_columns_evaluated_once(
        exploded, closes=F.slice("run", end - length + 1, length)
    )
    return sliced.select("symbol", block, "pair.own.*", "closes", "pair.next")


def time_range_window(first: int, last: int) -> WindowSpec:
    """Return a per-symbol range window from `first` to `last` seconds relative to the current row.

    For use with `with_time_range_columns`.
    """
    return (
        Window.partitionBy("symbol", "_frame_day")
        .orderBy("_second")
        .rangeBetween(first, last)
    )


def value_at_offset(column: str, seconds: int) -> Column:
    """Return `column` from the symbol's row exactly `seconds` later, or null if there is no such row.

    For use with `with_time_range_columns`.
    """
    return F.max(column).over(time_range_window(seconds, seconds))


def with_time_range_columns(
    df: DataFrame, columns: dict[str, Column], before: int = 0, after: int = 0
) -> DataFrame:
    """Add `day` and window `columns` that look up to `before` seconds back and `after` seconds ahead, across midnight.

    Rows near midnight are replicated into the adjacent day's partition, so one shuffle by symbol and day suffices.
    """
    if max(before, after) > DAY:
        raise ValueError("A clock frame reaches one day at most.")
    frame_days = F.array_distinct(
        F.array(
            *(
                day_of(add_seconds("ts", offset))
                for offset in sorted({-after, 0, before})
            )
        )
    )
    replicated = df.select(
        "*",
        epoch_seconds("ts").alias("_second"),
        F.explode(frame_days).alias("_frame_day"),
    )
    windowed = (
        repartition_by_keys(replicated, "symbol", "_frame_day")
        .withColumns(columns)
        .filter(F.col("_frame_day") == day_of("ts"))
    )
    return windowed.drop("_second", "day").withColumnRenamed("_frame_day", "day")


def top_per_group(
    df: DataFrame, keys: list[str], order: list[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows per group, ranked from 1. Each map task shuffles only its local top `count`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= count)


def _block_boundary_context(
    df: DataFrame, size: int, order: str, block: str
) -> DataFrame:
    """Return each block's preceding `size` closes (`carried`) and next row (`following`), using only boundary rows."""
    block_window = Window.partitionBy("symbol", block).orderBy(order)
    symbol_window = Window.partitionBy("symbol").orderBy(block)
    is_boundary = (
        F.lag(order).over(block_window).isNull()
        | F.lead(order, size).over(block_window).isNull()
    )
    boundary_rows = _collect_block_rows(
        df.withColumn("_at_edge", is_boundary).filter("_at_edge").drop("_at_edge"),
        order,
        block,
    )
    context_cols = {
        "earlier": F.flatten(
            F.collect_list("rows.close").over(symbol_window.rowsBetween(-size, -1))
        ),
        "following": F.lead(F.get("rows", 0)).over(symbol_window),
    }
    preceding_closes = last_elements("earlier", size).alias("carried")
    return boundary_rows.withColumns(context_cols).select(
        "symbol", block, preceding_closes, "following"
    )


def _collect_block_rows(df: DataFrame, order: str, block: str) -> DataFrame:
    value_cols = [name for name in df.columns if name not in ("symbol", block, order)]
    return df.groupBy("symbol", block).agg(
        F.sort_array(F.collect_list(F.struct(order, *value_cols))).alias("rows")
    )


def _preceding_rows_window(keys: list[str], order: list[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _filter_non_null_keys(df: DataFrame, block: str) -> DataFrame:
    """Drop null join keys up front so that both sides of the downstream join reuse one shuffle.

    Spark would otherwise infer this filter for only one side.
    """
    return df.filter(F.col("symbol").isNotNull() & F.col(block).isNotNull())
