"""Exact top-k inner-product search over vector-approximation files (Weber, Schek and Blott, 1998).

The index is a table of blocks. Each block stores a few thousand vectors along with their quantized cell index in
every dimension. A search compares every query block against every index block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barflow.common.scratch import materialize
from barflow.llm.documents import deduplicate_by_id
from barflow.llm.ragged import parent_indices, concat_ranges

BLOCK_COMPONENTS = 1 << 19
BOUNDS_BATCH_SIZE = 1 << 20
ROUNDING_TOLERANCE = 1e-12  # Relative padding on every cell, so bounds stay valid under floating-point rounding
INT64_INFO = np.iinfo(np.int64)
BLOCK_SCHEMA = "block bigint, integral boolean, ids binary, lows binary, highs binary, cells binary, vectors binary"


@dataclass(frozen=True)
class ApproximationFile:
    """One block of the index."""

    ids: np.ndarray
    lows: (
        np.ndarray
    )  # Shape (cells, dimensions), like `highs`: the min and max component in each cell
    highs: np.ndarray
    cells: np.ndarray  # Shape (vectors, dimensions)
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "ApproximationFile":
        """Build a block by quantizing each dimension into equal-frequency cells."""
        order = np.argsort(vectors, axis=0, kind="stable")
        sorted_values = np.take_along_axis(vectors, order, axis=0).astype(float)
        num_cells = min(2**bits, len(ids))
        offsets = np.arange(num_cells + 1) * len(ids) // num_cells
        cells = np.empty(vectors.shape, np.uint8)
        np.put_along_axis(
            cells, order, parent_indices(np.diff(offsets))[:, None], axis=0
        )
        return cls(
            ids,
            sorted_values[offsets[:-1]],
            sorted_values[offsets[1:] - 1],
            cells,
            vectors,
        )

    @classmethod
    def from_row(cls, row: dict) -> "ApproximationFile":
        ids = np.frombuffer(row["ids"], np.int64)
        dtypes = {
            "lows": float,
            "highs": float,
            "cells": np.uint8,
            "vectors": np.int64 if row["integral"] else float,
        }
        num_dims = len(row["cells"]) // len(ids)
        return cls(
            ids,
            *(
                np.frombuffer(row[name], dtype).reshape(-1, num_dims)
                for name, dtype in dtypes.items()
            ),
        )

    def to_row(self) -> dict:
        buffers = {name: array.tobytes() for name, array in vars(self).items()}
        return {"integral": self.vectors.dtype.kind == "i"} | buffers

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> pa.Table:
        lows, highs = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.lows, self.highs)
        )
        centers = lows / 2 + highs / 2
        radii = (
            highs / 2 - lows / 2 + ROUNDING_TOLERANCE * (np.abs(lows) + np.abs(highs))
        )
        results = []
        batch_size = max(1, BOUNDS_BATCH_SIZE // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            estimate = batch @ centers.T
            margin = np.abs(batch.astype(float)) @ radii.T
            unbounded = ~np.isfinite(estimate + margin)
            estimate[unbounded], margin[unbounded] = 0, np.inf
            for query_id, query, lower, upper in zip(
                query_ids[start:], batch, estimate - margin, estimate + margin
            ):
                eligible = np.flatnonzero((self.ids != query_id) | (not skip_own))
                results.append(
                    self._refine(query, eligible, lower[eligible], upper[eligible], k)
                )
        indices, scores, read_counts = zip(*results)
        sizes = list(map(len, indices))
        columns = {
            "query_id": np.repeat(query_ids, sizes),
            "vec_id": self.ids[np.concatenate(indices)],
        }
        return pa.table(
            columns
            | {"score": np.concatenate(scores), "reads": np.repeat(read_counts, sizes)}
        )

    def _refine(
        self,
        query: np.ndarray,
        indices: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Compute exact scores by descending upper bound until no remaining candidate can reach the kth score."""
        top_k = indices[:0]
        scores = _inner_products(self.vectors[:0], query)
        num_read = 0
        if scores.dtype.kind == "i":
            lower = lower.clip(INT64_INFO.min, INT64_INFO.max)
            upper = upper.clip(INT64_INFO.min, INT64_INFO.max)
        candidates = np.flatnonzero(
            upper >= (np.partition(lower, -k)[-k] if len(lower) > k else -np.inf)
        )
        candidates = candidates[np.argsort(-upper[candidates])]
        while num_read < len(candidates) and (
            len(top_k) < k or upper[candidates[num_read]] >= scores[-1]
        ):
            batch = indices[candidates[num_read : 2 * num_read + k]]
            top_k = np.append(top_k, batch)
            scores = np.append(scores, _inner_products(self.vectors[batch], query))
            order = np.lexsort((~self.ids[top_k], scores))[::-1][:k]
            top_k = top_k[order]
            scores = scores[order]
            num_read = num_read + len(batch)
        return top_k, scores, num_read


def build_index(vectors: DataFrame, bits: int = 6) -> DataFrame:
    """Index `vectors` (vec_id, embedding) with 2**bits cells per dimension and return a materialized DataFrame.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the vector that sorts first. Shorter vectors are treated as zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits.")

    def build_block(key: tuple, rows: pa.Table) -> pa.Table:
        block = ApproximationFile.of(*_as_matrix(rows.sort_by("vec_id")), bits)
        return pa.Table.from_pylist([{"block": key[0].as_py()} | block.to_row()])

    vectors_df, _ = _assign_blocks(vectors, "block")
    return materialize(
        vectors_df.groupBy("block").applyInArrow(build_block, BLOCK_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, skip_own: bool = False
) -> DataFrame:
    """Return the top `k` inner products for each of `queries` (vec_id, embedding) as query_id, rank, vec_id, score.

    Queries are cleaned the same way as indexed vectors. Ties are broken by ascending vec_id, and `skip_own` excludes
    a query's own id from its results. Integer vectors have exact integer scores, clamped to the bigint range. The
    result is empty if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries_df, num_query_blocks = _assign_blocks(queries, "query_block")
    max_block, integral = index.agg(F.max("block"), F.every("integral")).first()
    score_type = (
        "bigint" if integral is not False and _is_integral(queries) else "double"
    )

    def search_block(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(index_rows) or not len(query_rows):
            return pa.table({})
        block = ApproximationFile.from_row(index_rows.to_pylist()[0])
        with np.errstate(over="ignore", invalid="ignore"):
            return block.search(
                *_as_matrix(query_rows, block.cells.shape[1]), k, skip_own
            ).drop_columns("reads")

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    index_groups = index.withColumn(
        "query_block", explode_range(num_query_blocks)
    ).groupBy("block", "query_block")
    query_groups = queries_df.withColumn(
        "block", explode_range((max_block or 0) + 1)
    ).groupBy("block", "query_block")
    hits = index_groups.cogroup(query_groups).applyInArrow(
        search_block, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Assign valid vectors to evenly sized blocks, hashing by id so that identical vectors do not cause skew."""
    is_valid = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    embedding = F.col("embedding").cast(
        "array<bigint>" if _is_integral(vectors) else "array<double>"
    )
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), embedding
    )
    valid_df = deduplicate_by_id(valid_df, "vec_id", "embedding")
    num_vectors, num_dims = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_blocks = max(1, math.ceil(num_vectors * (num_dims or 1) / BLOCK_COMPONENTS))
    return (
        valid_df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))),
        num_blocks,
    )


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _as_matrix(
    rows: pa.Table, num_dims: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    embeddings = rows["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    components = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(rows), max(lengths.max(), num_dims or 1)), components.dtype)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = components
    return rows["vec_id"].to_numpy(), matrix[:, :num_dims]


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this sum gives identical vectors identical scores regardless of row position.
    scores = (vectors * query).sum(axis=1)
    if scores.dtype.kind == "f":
        return np.where(np.isnan(scores), -np.inf, scores)
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float)) > INT64_INFO.max / 2
    ).any():
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(INT64_INFO.min, INT64_INFO.max)
            .astype(np.int64)
        )
    return scores
