"""Byte-level BPE tokenizer: encodes text to token ids with byte offsets, and decodes ids back to bytes."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barflow.llm.documents import normalize_text
from barflow.llm.pretokeniser import Pretokeniser
from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from barflow.llm.tasks import SharedBroadcast, sliced_udf
from barflow.llm.token_cache import TOKEN_ID_DTYPE, TokenCache

NO_MERGE = 2**31 - 1
LONG_PIECE_BYTES = 128  # above this, a heap is cheaper than one vectorized pass per merge; both give the same ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one line per token: its Base64-encoded bytes, a space and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """BPE column functions for a vocabulary in which a token's rank is both its id and its merge priority.

    Rows are processed independently and other columns are unaffected, so duplicate rows give duplicate results and
    empty input gives empty output. Null or empty text has no tokens. On rank ties, the leftmost pair merges first.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._codec = SharedBroadcast(spark, Codec(ranks))

    def encode(self, text: Column | str = "text") -> Column:
        """Tokenize text into a struct of `ids` and `offsets`, both binary fields of packed little-endian uint32 values.

        Each offset is the UTF-8 byte position where its token starts, so any span of ids maps back to a span of text.
        """
        codec = self._codec
        return sliced_udf(
            lambda texts: codec.value.encode(texts), "ids binary, offsets binary"
        )(normalize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input is treated as empty, and out-of-vocabulary ids are skipped."""
        codec = self._codec
        return sliced_udf(lambda values: codec.value.decode(values), "binary")(
            F.coalesce(ids, F.lit(b""))
        )


class Codec:
    """Encodes and decodes a batch of texts within a task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        # Append an empty sentinel token for out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self._token_bytes = np.diff(get_bytes_and_offsets(self._tokens)[1])
        self._pretokeniser = Pretokeniser()
        merge = PairMerger(ranks).merge
        self._cache = TokenCache(
            lambda pieces: pa.array(
                merge(pieces.to_numpy(zero_copy_only=False).tolist())
            )
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_starts = get_bytes_and_offsets(texts)
        piece_starts = np.append(self._pretokeniser.piece_starts(texts), len(data))
        pieces = to_binary_array(data, piece_starts).dictionary_encode()
        ids, id_offsets = self._cache.ids(pieces.dictionary, pieces.indices.to_numpy())
        bounds = id_offsets[np.searchsorted(piece_starts, text_starts)]
        offsets = lengths_to_offsets(self._token_bytes[ids])[:-1] - np.repeat(
            text_starts[:-1], np.diff(bounds)
        )
        columns = [
            to_binary_array(ids, bounds),
            to_binary_array(offsets.astype(TOKEN_ID_DTYPE), bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, bounds = get_bytes_and_offsets(packed_ids)
        if (bounds % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(f"Token ids take {TOKEN_ID_DTYPE.itemsize} bytes each.")
        decoded, token_starts = get_bytes_and_offsets(
            self._tokens.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
            )
        )
        return to_binary_array(decoded, token_starts[bounds // TOKEN_ID_DTYPE.itemsize])


class PairMerger:
    """Repeatedly merges the lowest-rank adjacent pair in a piece until no pair is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in pairs], np.int64)
        self._merged = np.array([*(rank for _, rank in pairs), NO_MERGE])

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        short_results = iter(
            self._merge_together(
                [piece for piece in pieces if len(piece) <= LONG_PIECE_BYTES]
            )
        )
        return [
            (
                next(short_results)
                if len(piece) <= LONG_PIECE_BYTES
                else self._merge_by_heap(piece)
            )
            for piece in pieces
        ]

    def _merge_together(self, pieces: list[bytes]) -> np.ndarray:
        """Merge a batch of pieces in vectorized passes, applying one merge to each unfinished piece per pass."""
        data, starts = get_bytes_and_offsets(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        piece_indices = parent_indices(np.diff(starts))
        ranks = np.full(len(ids), NO_MERGE)
        keep_mask = np.ones(len(ids), bool)
        active = np.arange(len(ids))
        stale_mask = np.ones(len(ids), bool)
        while len(active):
            positions = np.flatnonzero(stale_mask[:-1])
            left = active[positions]
            right = active[positions + 1]
            pair_ranks = self._merged[
                find_sorted(self._pairs, ids[left] << 32 | ids[right])
            ]
            ranks[left] = np.where(
                piece_indices[left] == piece_indices[right], pair_ranks, NO_MERGE
            )
            ranks[active[-1]] = NO_MERGE
            run_starts, run_lengths = find_runs(piece_indices[active])
            best_pairs = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), run_starts
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[active[positions]], keep_mask[active[positions + 1]] = (
                ranks[active[positions]],
                False,
            )
            stale_mask = np.zeros(len(active), bool)
            stale_mask[positions] = stale_mask[positions - 1] = True
            remaining = np.repeat(can_merge, run_lengths) & keep_mask[active]
            active = active[remaining]
            stale_mask = stale_mask[remaining]
        bounds = lengths_to_offsets(
            np.bincount(piece_indices[keep_mask], minlength=len(pieces))
        )
        return to_binary_array(ids[keep_mask].astype(TOKEN_ID_DTYPE), bounds).to_numpy(
            zero_copy_only=False
        )

    def _merge_by_heap(self, piece: bytes) -> bytes:
        ends = list(
            range(1, len(piece) + 1)
        )  # end offset of the token starting at each byte; 0 once merged away
        prev_starts = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(piece):
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end],
            TOKEN_ID_DTYPE,
        ).tobytes()
