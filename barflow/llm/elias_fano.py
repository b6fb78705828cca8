"""Elias-Fano encoding of non-decreasing sequences, with random access and search directly on the encoded data."""

from functools import cached_property

import numpy as np

from barflow.llm.ragged import sliding_uint64_view

# Lookup table of set-bit positions for each byte value.
_SET_BITS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    stable=True,
)
HEADER_BYTES = 16


def encode(values: np.ndarray) -> bytes:
    """Encode values in about 2 + log2(mean gap) bits each: packed low bits, then unary-coded gaps of the high bits."""
    values = np.ascontiguousarray(values, "<i8")
    max_value = int(values.max(initial=0))
    width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    high_bits = np.zeros(len(values) + (max_value >> width) + 1, bool)
    high_bits[(values >> width) + np.arange(len(values))] = True
    packed = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, high_bits)
    )
    return np.array([len(values), width], "<i8").tobytes() + b"".join(packed) + bytes(8)


class EliasFano:
    """A view over an Elias-Fano encoded buffer. All lookups are vectorized."""

    def __init__(self, data: np.ndarray):
        self._size, self._width = data[:HEADER_BYTES].view("<i8").tolist()
        self._low_words = sliding_uint64_view(data[HEADER_BYTES:])
        self._highs = data[HEADER_BYTES + (self._size * self._width + 7) // 8 :]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        byte_pos = (
            np.searchsorted(self._ones_before, indices.astype(np.int32), side="right")
            - 1
        )
        bit_pos = (
            8 * byte_pos
            + _SET_BITS[self._highs[byte_pos], indices - self._ones_before[byte_pos]]
        )
        return (bit_pos - indices) << self._width | self._lows(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        indices = np.where(high > 0, self._count_up_to(np.maximum(high - 1, 0)), 0)
        ends = self._count_up_to(high)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(indices < ends)
        left = indices[active]
        right = ends[active]
        low = low[active]
        while len(active):
            mid = (left + right) >> 1
            mid_low = self._lows(mid)
            is_match[active[mid_low == low]] = True
            left = np.where(mid_low < low, mid + 1, left)
            right = np.where(mid_low < low, right, mid)
            indices[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            low = low[remaining]
        return indices, is_match

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self._width
        return self._low_words[bit_pos >> 3].view(np.int64) >> (bit_pos & 7) & (
            (1 << self._width) - 1
        )

    def _count_up_to(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are <= `high`, i.e. the set bits before the zero bit with that rank."""
        high = np.minimum(high, self._zeros_before[-1] - 1)
        byte_pos = (
            np.searchsorted(self._zeros_before, high.astype(np.int32), side="right") - 1
        )
        return (
            8 * byte_pos
            + _SET_BITS[~self._highs[byte_pos], high - self._zeros_before[byte_pos]]
            - high
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.cumulative_sum(
            np.bitwise_count(self._highs), dtype=np.int32, include_initial=True
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 8 * np.arange(len(self._ones_before), dtype=np.int32) - self._ones_before
