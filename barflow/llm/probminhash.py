"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

See Moulton and Jiang (2018) for the similarity measure and Ertl (2020) for the signatures. With equal weights, the
similarity reduces to the standard Jaccard index.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from barflow.llm.words import GOLDEN_GAMMA, hash_strings, splitmix64_mix, split_words

# A weighted shingle is packed into 64 bits: the hash in the high bits and a fixed-point weight in the low bits.
WEIGHT_BITS, WEIGHT_UNIT = 16, 1024
HASH_BITS = 64 - WEIGHT_BITS
WEIGHT_MASK = (1 << WEIGHT_BITS) - 1
EMPTY_REGISTER = int(np.float32(np.inf).view(np.uint32)) << 32


def weighted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and the number of shingles per text. Supports up to 65,536 texts.

    A shingle is `shingle_words` consecutive lowercased words, weighted by 1 + ln(count). A shorter text is one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    starts = lengths_to_offsets(words.lengths + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = hash_strings(words.distinct)[
        words.codes
    ]
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
    n_shingles = np.maximum(words.lengths - shingle_words + 1, 1)
    hashes = (
        splitmix64_mix(hashes[concat_ranges(starts[:-1], n_shingles)]) >> WEIGHT_BITS
    )
    keys, counts = np.unique(
        parent_indices(n_shingles).view(np.uint64) << HASH_BITS | hashes,
        return_counts=True,
    )
    weights = np.rint(WEIGHT_UNIT * (1 + np.log(counts))).astype(np.uint64)
    return keys << WEIGHT_BITS | weights, np.bincount(
        (keys >> HASH_BITS).view(np.int64), minlength=len(texts)
    )


def signatures(shingles: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute each text's signature. Two texts match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register, which
    keeps the earliest shingle. A process stops once it passes the maximum arrival time in its text's registers, so in
    long texts nearly all processes stop after one arrival.
    """
    # Registers pack the arrival time (high bits) with a shingle fingerprint; positive floats sort by bit pattern.
    registers = np.full((len(sizes), n_registers), EMPTY_REGISTER, np.uint64)
    rows = parent_indices(sizes)
    times = np.zeros(len(shingles), np.float32)
    n_draws = 0
    while len(shingles):
        draws = np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64)[
            :, None
        ]
        random = splitmix64_mix((shingles >> WEIGHT_BITS) + draws * GOLDEN_GAMMA)
        gaps = -np.log1p((random >> 40).astype(np.float32) * -(2.0**-24)) / (
            shingles & WEIGHT_MASK
        ).astype(np.float32)
        arrivals = times + (np.cumsum(gaps, axis=0) if len(draws) > 1 else gaps)
        register_idx = rows * n_registers + (
            (random & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        entries = arrivals.view(np.uint32).astype(np.uint64) << 32 | shingles >> 32
        np.minimum.at(registers.ravel(), register_idx.ravel(), entries.ravel())
        max_times = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(arrivals[-1] <= max_times[rows])
        shingles = shingles[active]
        rows = rows[active]
        times = arrivals[-1, active]
        n_draws = n_draws + len(draws)
    return registers.astype(np.uint32)


def similarities(
    query: np.ndarray, candidates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the exact similarity between the query's shingles (weights x) and each candidate's (weights y):

        the sum over common shingles i of 1 / (the sum over all shingles j of max(x[j] / x[i], y[j] / y[i])).

    With shingles sorted by y / x, the maximum is the first term for j <= i and the second term for j > i.
    """
    rows = parent_indices(sizes)
    cols = find_sorted(query >> WEIGHT_BITS, candidates >> WEIGHT_BITS)
    weights = (candidates & WEIGHT_MASK).astype(float)
    y = np.zeros((len(sizes), len(query) + 1))
    y[rows, cols] = weights
    x = (query & WEIGHT_MASK).astype(float)
    y = y[:, :-1]
    order = np.argsort(y / x, axis=1)
    x = x[order]
    y = np.take_along_axis(y, order, axis=1)
    y_suffix_sums = np.bincount(rows, weights)[:, None] - np.cumsum(y, axis=1)
    return (x * y / (y * np.cumsum(x, axis=1) + x * y_suffix_sums)).sum(axis=1)
