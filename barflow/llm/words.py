"""Vectorized word tokenization, string hashing and code point extraction."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    sliding_uint64_view,
    parent_indices,
    concat_ranges,
)

GOLDEN_GAMMA = 0x9E3779B97F4A7C15  # SplitMix64 state increment


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Dictionary-encoded so string operations run once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray  # Index into `distinct` for each word
    rows: np.ndarray  # Index of the source text for each word
    lengths: np.ndarray  # Word count of each text


def split_words(texts: pa.Array, ascii_space_only: bool = False) -> Words:
    """Split texts into words on runs of whitespace."""
    word_lists = (
        pc.ascii_split_whitespace if ascii_space_only else pc.utf8_split_whitespace
    )(texts)
    data, offsets = get_bytes_and_offsets(word_lists.flatten())
    # Empty words occupy no bytes, so dropping their offsets removes them without copying the data buffer.
    empty_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
    list_offsets = word_lists.offsets.to_numpy()
    encoded = (
        to_binary_array(data, np.delete(offsets, empty_indices))
        .view(pa.string())
        .dictionary_encode()
    )
    lengths = np.diff(list_offsets - np.searchsorted(empty_indices, list_offsets))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), parent_indices(lengths), lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute platform-independent uint64 hashes by summing 8-byte chunks, each mixed with its position."""
    data, offsets = get_bytes_and_offsets(strings)
    chunk_counts = np.diff(offsets) // 8 + 1
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    bytes_left = (np.repeat(offsets[1:], chunk_counts) - starts).view(np.uint64)
    values = sliding_uint64_view(np.pad(data, (0, 8)))[starts] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    chunk_hashes = splitmix64_mix(values ^ splitmix64_mix(bytes_left + GOLDEN_GAMMA))
    return splitmix64_mix(
        np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with pseudorandom output."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count of each text."""
    concatenated = get_bytes_and_offsets(texts)[0].tobytes().decode()
    return (
        np.frombuffer(concatenated.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )
