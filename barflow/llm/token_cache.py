"""A cache of token ids per text piece, which speeds up tokenisation because most pieces recur."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import get_bytes_and_offsets, find_sorted
from barflow.llm.words import hash_strings

TOKEN_ID_DTYPE = np.dtype("<u4")  # layout of token ids and offsets in binary columns
GENERATION_BYTES = 48 << 20
ENTRY_BYTES = 48  # per-entry overhead beyond the piece and its ids, including headroom to copy the index


class AppendOnlyBinaryArray:
    """A binary array that supports appending without copying existing values."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def append(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self._offsets += (offsets[1:] + len(self._data)).data
        self._data += data.data

    def keep(self, indices: np.ndarray) -> None:
        retained = self.values.take(indices)
        self._data, self._offsets = bytearray(), bytearray(8)
        self.append(retained)

    @property
    def values(self) -> pa.Array:
        """A zero-copy view, which must be released before the next `append`."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) // 8 - 1, buffers
        )


class TokenCache:
    """An LRU cache of token ids by piece. Evicts down to `GENERATION_BYTES` once it exceeds twice that size.

    Pieces are looked up in batches by hash and then compared by value, so hash collisions never return wrong ids.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode, self._calls = encode, 0
        self._pieces = AppendOnlyBinaryArray()
        self._ids = AppendOnlyBinaryArray()
        self._last_call = np.zeros(0, np.int32)
        self._hashes = np.zeros(0, np.uint64)
        self._entry_of_hash = np.zeros(0, np.int32)

    def ids(
        self, distinct_pieces: pa.Array, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `distinct_pieces[codes]` and each piece's offset into them."""
        cache_bytes = (
            self._pieces.values.nbytes
            + self._ids.values.nbytes
            + ENTRY_BYTES * len(self._hashes)
        )
        if cache_bytes > 2 * GENERATION_BYTES:
            self._forget_older()
        entries = self._entries(distinct_pieces)
        self._calls += 1
        self._last_call[entries] = self._calls
        data, offsets = get_bytes_and_offsets(
            self._ids.values.take(entries).take(codes)
        )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache entry index of each piece, encoding and inserting any cache misses."""
        hashes = hash_strings(distinct_pieces)
        entries = np.full(len(distinct_pieces), -1)
        order = np.argsort(hashes)
        positions = find_sorted(self._hashes, hashes[order])
        hash_hits = order[positions >= 0]
        candidates = self._entry_of_hash[positions[positions >= 0]]
        is_match = pc.equal(
            self._pieces.values.take(candidates),
            distinct_pieces.take(hash_hits).cast(pa.large_binary()),
        )
        entries[hash_hits] = np.where(
            is_match.to_numpy(zero_copy_only=False), candidates, -1
        )
        if len(misses := order[entries[order] < 0]):
            new_pieces = distinct_pieces.take(misses)
            self._ids.append(self._encode(new_pieces))
            self._pieces.append(new_pieces)
            entries[misses] = len(self._hashes) + np.arange(len(misses))
            insert_positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
            self._entry_of_hash = np.insert(
                self._entry_of_hash, insert_positions, entries[misses]
            )
            self._last_call = np.pad(self._last_call, (0, len(misses)))
        return entries

    def _forget_older(self) -> None:
        keep_mask = np.zeros(len(self._hashes), bool)
        sizes = ENTRY_BYTES + sum(
            pc.binary_length(array.values).to_numpy()
            for array in (self._pieces, self._ids)
        )
        recency_order = np.argsort(-self._last_call)
        keep_mask[
            recency_order[np.cumsum(sizes[recency_order]) <= GENERATION_BYTES]
        ] = True
        for array in (self._pieces, self._ids):
            array.keep(np.flatnonzero(keep_mask))
        hash_mask = keep_mask[self._entry_of_hash]
        new_indices = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._entry_of_hash = (
            self._hashes[hash_mask],
            new_indices[self._entry_of_hash[hash_mask]],
        )
        self._last_call = self._last_call[keep_mask]
