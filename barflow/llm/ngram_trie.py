"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each root is the word immediately before the predicted word. A root has two kinds of children: its successors, and its
predecessors, which form two-word contexts. A context's successors are stored as ranks within the root's successors,
which are much smaller than word ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from barflow.llm.elias_fano import EliasFano, encode
from barflow.llm.ragged import find_sorted, lengths_to_offsets, find_runs

# Trigrams (w1, w2, w3), where w3 is the predicted word, are stored as three rows of 64-bit ids in the order w2, w1, w3.
# Frequent words have narrow ids, below WILDCARD_ID. All other words have wide ids, which sort after narrow ids.
WILDCARD_ID = (
    1 << 21
) - 1  # denotes a bigram when used as w1, a context as w3, and a root as both

NgramCounts = tuple[
    np.ndarray, np.ndarray
]  # n-grams and their associated rows of counts

# Probabilities are quantised to one byte c and decoded as 10 ** (-COST_UNIT * c * c), which is most precise near 1.
COST_UNIT = 16 / 255**2
SECTIONS = 14


def stack_ngrams(w1: np.ndarray, w2: np.ndarray, w3: np.ndarray) -> np.ndarray:
    return np.stack(np.broadcast_arrays(w2, w1, w3))


def unstack_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split n-grams into (w1, w2, w3). Inverse of `stack_ngrams`."""
    return ngrams[1], ngrams[0], ngrams[2]


def is_wide(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) > WILDCARD_ID


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map each input n-gram to them."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for ids in ngrams:
        wide_mask = is_wide(ids)
        ranks = np.where(wide_mask, 0, ids)
        ranks[wide_mask] = (
            ranks.max(initial=0) + 1 + np.unique_inverse(ids[wide_mask])[1]
        )
        radix = int(ranks.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > 1 << 63:
            keys = np.unique_inverse(keys)[1]
        keys = keys * radix + ranks
    keys, inverse = np.unique_inverse(keys)
    unique_idx = np.empty_like(keys)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_idx, axis=1), inverse


def sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[NgramCounts, np.ndarray]:
    """Group by n-gram and sum the values. Also return the inverse indices, as in `distinct`."""
    ngrams, inverse = distinct(ngrams)
    sums = np.zeros((len(values), ngrams.shape[1]), np.int64)
    for total, row in zip(sums, values):
        np.add.at(total, inverse, row)
    return (ngrams, sums), inverse


def contexts_of(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    """Group sorted distinct n-grams by context, returning each context's total count and number of successors."""
    w1, w2, _ = unstack_ngrams(ngrams)
    starts, sizes = find_runs(w2, w1)
    return stack_ngrams(w1[starts], w2[starts], WILDCARD_ID), np.stack(
        [np.add.reduceat(counts, starts), sizes]
    )


def bigrams_of(trigrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    """Group distinct trigrams by suffix bigram, returning each bigram's total count and continuation count."""
    (pairs, sums), _ = sum_by_ngram(
        trigrams[::2], np.stack([counts, np.ones_like(counts)])
    )
    return stack_ngrams(WILDCARD_ID, *pairs), sums


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.sqrt(-np.log10(np.minimum(probabilities, 1)) / COST_UNIT))
        .clip(max=255)
        .astype(np.uint8)
    )


@dataclass(frozen=True)
class Smoothing:
    """Interpolated Kneser-Ney smoothing with a Pitman-Yor `strength` parameter that down-weights rare contexts."""

    discount: float = 0.9
    strength: float = 2.0

    def backoffs(self, totals: np.ndarray, num_successors: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context."""
        return (self.strength + self.discount * num_successors) / (
            totals + self.strength
        )

    def kept(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram, before the backoff term is added."""
        return (counts - self.discount) / (totals + self.strength)


def serialize_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
    wide_unigrams: tuple[np.ndarray, np.ndarray] | None = None,
    totals: NgramCounts | None = None,
) -> bytes:
    """Build a trie from sorted distinct trigrams and serialize it to bytes.

    `unigram_probs` is indexed by narrow id; `wide_unigrams` has the ids and probabilities of the other predicted words.
    Bigrams use continuation counts (the number of distinct trigrams ending in them). A shard with only some of a root's
    trigrams needs `totals`: the root and the shard's bigrams and contexts, sorted, with their counts across all shards.
    """
    wide_ids = np.unique(
        np.concatenate(
            [
                ids[is_wide(ids)]
                for ids in ([trigrams, totals[0]] if totals else [trigrams])
            ]
        )
    )
    probs_by_label = np.ones(WILDCARD_ID + 1 + len(wide_ids))
    probs_by_label[: len(unigram_probs)] = unigram_probs
    if wide_unigrams:
        probs_by_label[_labels(wide_ids, wide_unigrams[0])] = wide_unigrams[1]
    levels = (
        (_labels(wide_ids, ngrams), values)
        for ngrams, values in _lower_levels(trigrams, counts, totals)
    )
    (
        (roots, root_sums),
        (bigrams, (_, continuation_counts)),
        (contexts, context_sums),
    ) = levels
    trigrams, roots = _labels(wide_ids, trigrams), roots[0]

    bigram_root_idx = np.searchsorted(roots, bigrams[0])
    context_root_idx = np.searchsorted(roots, contexts[0])
    root_sizes = np.bincount(bigram_root_idx, minlength=len(roots))
    root_backoffs = smoothing.backoffs(*root_sums)
    context_backoffs = smoothing.backoffs(*context_sums)
    bigram_probs = smoothing.kept(continuation_counts, root_sums[0][bigram_root_idx])
    bigram_probs += root_backoffs[bigram_root_idx] * probs_by_label[bigrams[2]]

    bigram_idx = np.searchsorted(
        _pack_int64(*bigrams[::2]), _pack_int64(*trigrams[::2])
    )
    context_idx = np.searchsorted(
        _pack_int64(*contexts[:2]), _pack_int64(*trigrams[:2])
    )
    trigram_probs = smoothing.kept(counts, context_sums[0][context_idx])
    trigram_probs += context_backoffs[context_idx] * bigram_probs[bigram_idx]
    successor_ranks = (
        bigram_idx - lengths_to_offsets(root_sizes)[context_root_idx][context_idx]
    )
    prob_arrays = (
        probs_by_label[WILDCARD_ID + 1 :],
        root_backoffs,
        bigram_probs,
        context_backoffs,
        trigram_probs,
    )
    sections = [
        wide_ids.astype("<i8").tobytes(),
        *Level.encode([len(roots)], roots),
        *Level.encode(root_sizes, bigrams[2]),
        *Level.encode(np.bincount(context_root_idx, minlength=len(roots)), contexts[1]),
        *Level.encode(
            np.bincount(context_idx, minlength=len(context_root_idx)), successor_ranks
        ),
        *(quantise(probs).tobytes() for probs in prob_arrays),
    ]
    return lengths_to_offsets(list(map(len, sections)))[1:].astype(
        "<i8"
    ).tobytes() + b"".join(sections)


class Trie:
    """A zero-copy, lazily decoded view of a serialized trie, typically backed by a memory-mapped file."""

    def __init__(self, image: np.ndarray):
        wide_ids, *sections, _ = np.split(
            image[8 * SECTIONS :], image[: 8 * SECTIONS].view("<i8")
        )
        self._wide = wide_ids.view("<i8")
        self._wide_codes = sections[8]
        self._roots, self._bigrams, self._contexts, self._trigrams = map(
            Level, sections[0:8:2], sections[1:8:2]
        )
        (
            self._root_backoffs,
            self._bigram_codes,
            self._context_backoffs,
            self._trigram_codes,
        ) = sections[9:]

    def costs(
        self, trigrams: np.ndarray, unigram_codes: np.ndarray, partial: bool = False
    ) -> np.ndarray:
        """Return -log10 P(w3 | w1, w2) for each of the sorted trigrams, as an integer number of `COST_UNIT`s.

        For words with wide ids, the caller must add the unigram cost. If `partial` is set, the full cost is the sum of
        the results for the trigram, its bigram and its context, which may come from three different shards.
        """
        w1, w2, w3 = unstack_ngrams(_labels(self._wide, trigrams))
        starts, sizes = find_runs(w2)
        root = np.repeat(self._roots.child(np.zeros_like(starts), w2[starts]), sizes)
        starts, sizes = find_runs(w2, w1)
        context = np.repeat(self._contexts.child(root[starts], w1[starts]), sizes)
        pairs, inverse = np.unique_inverse(_pack_int64(root, w3))
        bigram = self._bigrams.child(pairs >> 32, pairs & 0xFFFFFFFF)[inverse]
        found = np.flatnonzero((context >= 0) & (bigram >= 0))
        trigram = np.full(len(w3), -1)
        trigram[found] = self._trigrams.child(
            context[found], bigram[found] - self._bigrams.first_child(root[found])
        )

        wide_cost = _decode_costs(
            self._wide_codes, np.maximum(w3 - WILDCARD_ID - 1, -1)
        )
        fallback = _decode_costs(
            unigram_codes, np.where(w3 < WILDCARD_ID, w3, -1)
        ) + _decode_costs(self._root_backoffs, root)
        base_cost = np.where(
            bigram >= 0, _decode_costs(self._bigram_codes, bigram) - wide_cost, fallback
        )
        backoff = _decode_costs(self._context_backoffs, context)
        delta = np.where(
            trigram >= 0,
            _decode_costs(self._trigram_codes, trigram)
            - wide_cost
            - base_cost
            - backoff,
            0,
        )
        if partial:
            return np.select(
                [trigrams[1] == WILDCARD_ID, trigrams[2] == WILDCARD_ID],
                [base_cost, backoff],
                delta,
            )
        return base_cost + backoff + delta


class Level:
    """One trie level, stored as pointers to each parent's first child and the child labels.

    Each parent's labels are offset past those of the previous parent, so that both sequences are monotonic.
    """

    def __init__(self, pointers: np.ndarray, labels: np.ndarray):
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)

    @staticmethod
    def encode(sizes: np.ndarray, labels: np.ndarray) -> tuple[bytes, bytes]:
        pointers = lengths_to_offsets(sizes)
        gaps = np.diff(labels, prepend=-1)
        first_children = pointers[pointers < len(labels)]
        gaps[first_children] = labels[first_children] + 1
        return encode(pointers), encode(lengths_to_offsets(gaps))

    def first_child(self, parents: np.ndarray) -> np.ndarray:
        starts, sizes = find_runs(parents)
        return np.repeat(self._pointers[parents[starts]], sizes)

    def child(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label. -1 denotes a missing parent or child."""
        valid_idx = np.flatnonzero(parents >= 0)
        starts, sizes = find_runs(parents[valid_idx])
        run_parents = parents[valid_idx[starts]]
        bases = self._labels[self._pointers[run_parents]] + 1
        ends = self._pointers[run_parents + 1]
        positions, is_match = self._labels.successor(
            np.repeat(bases, sizes) + labels[valid_idx]
        )
        children = np.full(len(parents), -1)
        children[valid_idx] = np.where(
            is_match & (positions <= np.repeat(ends, sizes)), positions - 1, -1
        )
        return children


def _lower_levels(
    trigrams: np.ndarray, counts: np.ndarray, totals: NgramCounts | None
) -> Iterator[NgramCounts]:
    """Yield a shard's roots, bigrams and contexts, each with their counts."""
    if totals:
        w1_is_wildcard, _, w3_is_wildcard = unstack_ngrams(totals[0] == WILDCARD_ID)
        for level_mask in (
            w1_is_wildcard & w3_is_wildcard,
            ~w3_is_wildcard,
            ~w1_is_wildcard,
        ):
            yield totals[0].compress(level_mask, axis=1), totals[1].compress(
                level_mask, axis=1
            )
    else:
        bigrams, sums = bigrams_of(trigrams, counts)
        yield contexts_of(bigrams, sums[1])
        yield bigrams, sums
        yield contexts_of(trigrams, counts)


def _labels(wide_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Map wide ids to shard-local labels above WILDCARD_ID. Unknown ones map to WILDCARD_ID, which matches no node."""
    labels = ids.astype(np.int32)
    wide_mask = is_wide(ids)
    labels[wide_mask] = WILDCARD_ID + 1 + find_sorted(wide_ids, ids[wide_mask])
    return labels


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _decode_costs(codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if not len(codes):
        return np.zeros(len(indices), np.int32)
    return np.square(codes[indices] * (indices >= 0), dtype=np.int32)
