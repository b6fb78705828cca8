"""Look up a model or other large record by key and apply it to each row, without copying the record into every row."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from barflow.common.skew import SALT, salt_hot_keys
from barflow.ml.ensemble import as_matrix

BROADCAST_BYTES = 64 << 20

MatrixFunction = Callable[[np.ndarray], np.ndarray | pa.Array]


@dataclass(frozen=True)
class RecordFunction:
    """`build` converts a record into a function that maps an input matrix to one `result_type` value per row."""

    build: Callable[[pa.StructScalar], MatrixFunction]
    result_type: pa.DataType

    def over(
        self, records: pa.StructArray, key: str
    ) -> Callable[[pa.Array, pa.Array], pa.Array]:
        """Return a function of a batch's keys and vectors. It yields null if the key, vector or record is missing."""
        index_by_key = {
            key_value: i for i, key_value in enumerate(records.field(key).to_pylist())
        }
        get_function = cache(
            lambda key_value: self.build(records[index_by_key[key_value]])
        )

        def apply(keys: pa.Array, vectors: pa.Array) -> pa.Array:
            keys = pc.if_else(vectors.is_valid(), keys, None)
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            results = []
            for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
                key_value = keys[rows[0]].as_py() if len(rows) else None
                values = (
                    get_function(key_value)(as_matrix(vectors.take(rows)))
                    if key_value in index_by_key
                    else pa.nulls(len(rows))
                )
                results.append(pa.array(values, self.result_type))
            return pa.concat_arrays(results).take(np.argsort(order))

        return apply


def apply_per_key(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    vectors: Column,
    function: RecordFunction,
    output: str,
    record_bytes: Column,
) -> DataFrame:
    """Apply `function` to add column `output`. `records` has one row per `key`, with estimated size `record_bytes`.

    Records are broadcast if their total size is within `BROADCAST_BYTES`; otherwise they are shuffled with the rows.
    """
    can_broadcast = (
        records.agg(F.sum(record_bytes)).first()[0] or 0
    ) <= BROADCAST_BYTES
    records = records.select(key, F.struct("*").alias("_record"))
    return (_apply_with_broadcast if can_broadcast else _apply_with_shuffle)(
        rows, records, key, vectors, function, output
    )


def _apply_with_broadcast(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    vectors: Column,
    function: RecordFunction,
    output: str,
) -> DataFrame:
    broadcast_records = rows.sparkSession.sparkContext.broadcast(
        records.toArrow()["_record"].combine_chunks()
    )

    @F.arrow_udf(from_arrow_type(function.result_type))
    def apply_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        apply = function.over(broadcast_records.value, key)
        for batch in batches:
            yield apply(*batch)

    return rows.withColumn(output, apply_udf(key, vectors))


def _apply_with_shuffle(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    vectors: Column,
    function: RecordFunction,
    output: str,
) -> DataFrame:
    """Sort each record ahead of its rows and stream the partition, to avoid holding all of a key's rows in memory."""
    columns = rows.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_record = []
        for batch in batches:
            lookup = pa.concat_arrays([*last_record, batch["_record"].drop_null()])
            last_record = [lookup[-1:]]
            data = batch.filter(batch["_record"].is_null())
            yield data.select(columns).append_column(
                output, function.over(lookup, key)(data[key], data["_vector"])
            )

    salted_rows, replicated_records = salt_hot_keys(
        rows.withColumn("_vector", vectors), records, [key]
    )
    combined = salted_rows.unionByName(
        replicated_records, allowMissingColumns=True
    ).repartition(key, SALT)
    schema = StructType(
        [*rows.schema, StructField(output, from_arrow_type(function.result_type))]
    )
    return combined.sortWithinPartitions(key, F.col("_record").isNull()).mapInArrow(
        process_partition, schema.toNullable()
    )
