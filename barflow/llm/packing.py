"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

Implements vector bin packing with the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011).
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import get_shuffle_partitions
from barflow.llm.documents import select_id_and_text, deduplicate_by_id
from barflow.llm.ragged import lengths_to_offsets
from barflow.llm.token_cache import TOKEN_ID_DTYPE
from barflow.llm.tokenising import Tokeniser

# Chunks are hash-partitioned into pools that are packed independently. Each pool leaves one partially filled sequence.
POOL_EXAMPLES, POOL_TOKENS = 4096, 1 << 23
CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_documents(
    docs: DataFrame, tokeniser: Tokeniser, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Tokenise and `pack` documents. A null or empty text produces one chunk containing only the end token."""
    docs = deduplicate_by_id(select_id_and_text(docs))
    # Size the pools from the byte count (about three bytes per token) to avoid tokenising twice.
    count, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return _pack(tokeniser.documents(docs), limits, count, (total_bytes or 0) // 3)


def pack(examples: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Pack examples (doc_id, ids, loss_from). Loss applies from position `loss_from` onward, or to all tokens if null.

    An example is split only if it exceeds a limit on its own. Returns one row per chunk: doc_id, start, length,
    loss_tokens, doc_tokens, ids, sequence_id and offset in the sequence (contiguous from 0). Sequence ids are unique
    but not consecutive. Examples with a null id or no tokens are dropped. Duplicate ids keep their minimum content and
    ties between chunks are broken by doc_id, so the result does not depend on the input partitioning.
    """
    examples = deduplicate_by_id(
        examples.select("doc_id", "ids", "loss_from"), content="ids"
    )
    count, total_bytes = examples.agg(F.count("*"), F.sum(F.length("ids"))).first()
    return _pack(examples, limits, count, (total_bytes or 0) // TOKEN_ID_DTYPE.itemsize)


def assemble_sequences(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded `ids` and `segments`. Loss applies to the last `loss_tokens` of each segment."""
    fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded = F.rpad(
        ids,
        limits.tokens * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    segments = F.transform("parts", lambda part: part.dropFields("ids"))
    return grouped.select(
        "sequence_id", padded.alias("ids"), segments.alias("segments")
    )


def fill_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin, measured in the first resource.

    Bins are filled one at a time. Among the items that fit, each step picks the one whose demands have the largest dot
    product with the remaining capacity. Resources are normalised by capacity and weighted by mean demand.
    """
    item_types, inverse, counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(inverse, kind="stable")
    cursors = lengths_to_offsets(counts)
    weighted_demands = item_types * demands.mean(axis=0) / capacity.astype(float) ** 3
    demands_by_resource = np.ascontiguousarray(item_types.T)
    bins, offsets = np.zeros((2, len(demands)), np.int64)
    current_bin, remaining = 0, capacity
    for _ in range(len(demands)):
        fits = (counts > 0) & (demands_by_resource <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity
            fits = counts > 0
        best = np.argmax(weighted_demands @ remaining * fits)
        item = queue[cursors[best]]
        bins[item], offsets[item], remaining = (
            current_bin,
            capacity[0] - remaining[0],
            remaining - item_types[best],
        )
        cursors[best] += 1
        counts[best] -= 1
    return bins, offsets


def _pack(
    examples: DataFrame, limits: SequenceLimits, count: int, tokens: int
) -> DataFrame:
    capacity = np.array(astuple(limits))

    def pack_pool(key: tuple, chunks: pa.Table) -> pa.Table:
        chunks = chunks.drop_columns("pool").sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        demands = np.column_stack(
            [chunks["length"], np.ones(len(chunks), np.int64), chunks["loss_tokens"]]
        )
        bins, offsets = fill_bins(demands, capacity)
        return chunks.append_column(
            "sequence_id", [key[0].as_py() << 32 | bins]
        ).append_column("offset", [offsets])

    n_pools = math.ceil(max(count / POOL_EXAMPLES, tokens / POOL_TOKENS, 1))
    pooled = _split_into_chunks(examples, limits).withColumn(
        "pool", F.pmod(F.hash("doc_id", "start"), F.lit(n_pools))
    )
    partitioned = pooled.repartitionById(
        min(n_pools, get_shuffle_partitions(examples.sparkSession)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(
        pack_pool, f"{CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
    )


def _split_into_chunks(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples into chunks that each fit in an empty sequence."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    n_tokens = F.col("doc_tokens")
    loss_from = F.greatest("loss_from", F.lit(0))
    with_counts = examples.withColumn(
        "doc_tokens", F.coalesce(F.floor(F.length("ids") / token_bytes), F.lit(0))
    )
    chunk_size = F.least(
        F.lit(limits.tokens),
        F.when(n_tokens - loss_from > limits.loss_tokens, limits.loss_tokens),
    )

    def build_chunk(start):
        length = F.least(chunk_size, n_tokens - start)
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.greatest(F.least(length, start + length - loss_from), F.lit(0)).alias(
                "loss_tokens"
            ),
            n_tokens,
            F.col("ids")
            .substr(start * token_bytes + 1, length * token_bytes)
            .alias("ids"),
        )

    starts = F.when(n_tokens > 0, F.sequence(F.lit(0), n_tokens - 1, chunk_size))
    return with_counts.select(
        F.col("doc_id").cast("bigint"), F.inline(F.transform(starts, build_chunk))
    )
