"""Helpers for running NumPy code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = (
    2 << 20
)  # input bytes a task processes at a time; a larger value gets its own slice
ROW_BYTES = 512  # per-row overhead, so that slices of tiny values stay bounded too
MAX_SHARED_BYTES = 128 << 20

Value = TypeVar("Value")


class SharedBroadcast(Generic[Value]):
    """A size-checked broadcast that each Python worker unpickles once, without needing this package installed."""

    def __init__(self, spark: SparkSession, value: Value):
        pickled = cloudpickle.dumps(value)
        if len(pickled) > MAX_SHARED_BYTES:
            raise ValueError(
                f"A {type(value).__name__} of {len(pickled)} bytes is too large to send to every task."
            )
        self._box = spark.sparkContext.broadcast({"packed": pickled})

    @property
    def value(self) -> Value:
        payload = self._box.value
        if "packed" in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files as soon as its result is stored, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about `limit` bytes in its `text` column."""
    for batch in batches:
        yield from (batch[span] for span in _slices_by_bytes(batch["text"], limit))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a string or binary column in size-bounded slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                func(values[span]) for span in _slices_by_bytes(values, SLICE_BYTES)
            )

    return F.arrow_udf(apply, return_type)


def partial_sum_by_keys(
    tables: Iterable[pa.Table], keys: list[str], max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate within a task, summing the non-key columns by `keys`, to send fewer rows back to the JVM."""

    def aggregate_tables(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(parts)
        value_cols = [name for name in table.column_names if name not in keys]
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in value_cols]
        )
        return (
            sums.rename_columns({f"{name}_sum": name for name in value_cols})
            .select(table.column_names)
            .to_batches()
        )

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= max_rows:
            yield from aggregate_tables(buffer)
            buffer = []
    if buffer:
        yield from aggregate_tables(buffer)


def _slices_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    return slices_by_size(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES,
        limit,
    )
