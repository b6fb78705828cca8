"""A quality classifier using similarity-weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.documents import sample_by_id, normalize_text
from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    binary_to_matrix,
    matrix_to_binary,
)
from barflow.llm.tasks import SharedBroadcast, sliced_udf
from barflow.llm.words import Words, hash_strings, splitmix64_mix, split_words

WORD_BUCKETS = 512
SHAPE_BUCKETS = 256
LENGTH_BINS = 16
REPEAT_BINS = 8
NUM_TERMS = WORD_BUCKETS + SHAPE_BUCKETS + LENGTH_BINS + 2 * REPEAT_BINS
BLOCK_PRODUCTS = 1 << 21  # max cosine similarities a task holds in memory at once
EPSILON = 1e-6  # floating-point tolerance for comparing cosine similarities

# Word shapes keep punctuation and collapse each run of capitals, other letters or digits: "Hello!!" becomes "Aa!!".
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class Voters:
    """The k-NN model: labelled examples as unit vectors, and the projection that embeds new texts in the same space."""

    center: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> "Voters":
        """Fit latent semantic analysis (LSA) using the top singular vectors of the centred TF-IDF matrix."""
        center = terms.sum(axis=0) / max(len(terms), 1)
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        centred = terms - center
        components = np.linalg.eigh((centred.T @ centred) * np.outer(idf, idf))[1][
            :, ::-1
        ][:, :dimensions]
        projection = (idf[:, None] * components).astype(np.float32)
        return cls(
            center, projection, _l2_normalize(centred @ projection), labels, neighbours
        )

    def embed(self, terms: np.ndarray) -> np.ndarray:
        return _l2_normalize((terms - self.center) @ self.projection) * terms.any(
            axis=1, keepdims=True
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score each vector by brute-force k-NN over the training examples, one block at a time."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        block_size = max(1, BLOCK_PRODUCTS // len(self.labels))
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            cutoffs = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - EPSILON, EPSILON
            )
            rows, cols = np.divmod(
                np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
            )
            weights = similarities[rows, cols].astype(float)
            positive_weight, total_weight = (
                np.bincount(rows, w, len(similarities))
                for w in (weights * self.labels[cols], weights)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


@dataclass(frozen=True)
class QualityClassifier:
    voters: SharedBroadcast[Voters]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 32,
        neighbours: int = 7,
    ) -> "QualityClassifier":
        """Train on the documents that `labels` (doc_id, label) marks as good (1) or bad (0).

        Uses a deterministic sample of at most `max_examples` labelled documents, which bounds the broadcast size.
        Null ids and labels are ignored. Duplicate ids count once, with their labels averaged.
        """
        doc_labels = labels.filter(F.col("label").isNotNull()).groupBy("doc_id")
        doc_labels = doc_labels.agg(F.avg(F.col("label").cast("double")).alias("label"))
        sample = F.broadcast(
            sample_by_id(
                doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), max_examples
            )
        )
        terms = sliced_udf(
            lambda texts: matrix_to_binary(term_vectors(texts).astype(np.float16)),
            "binary",
        )(normalize_text())
        examples = (
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .select("doc_id", "label", terms.alias("terms"))
        )
        table = (
            examples.groupBy("doc_id", "label")
            .agg(F.min("terms").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        matrix = binary_to_matrix(table["terms"], np.float16, NUM_TERMS).astype(
            np.float32
        )
        return cls(
            SharedBroadcast(
                docs.sparkSession,
                Voters.fit(matrix, table["label"].to_numpy(), dimensions, neighbours),
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the cosine-weighted share of good labels among the nearest neighbours (0 to 1), using only the text.

        Examples tied with the k-th neighbour are included. A text that is null, has no words, or has no neighbour with
        positive similarity scores the mean label. If there are no labels, every text scores 0.5.
        """
        model = self.voters

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(model.value.vote(model.value.embed(term_vectors(texts))))

        return sliced_udf(predict, "double")(normalize_text(text))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return sqrt-scaled counts of five equally weighted term groups: words, shapes, lengths, word and bigram repeats."""
    words = split_words(texts)
    shapes = _collapse_lowercase_runs(words.distinct)
    for pattern, replacement in SHAPE_RULES:
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(
            encoded.dictionary, pattern, replacement
        ).take(encoded.indices)
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    length_bins = np.minimum(pc.utf8_length(words.distinct).to_numpy(), LENGTH_BINS) - 1
    same_row = words.rows[1:] == words.rows[:-1]
    counts = [
        _count_terms(words, words.rows, hashes % WORD_BUCKETS, WORD_BUCKETS),
        _count_terms(
            words,
            words.rows,
            (hash_strings(shapes) % SHAPE_BUCKETS)[words.codes],
            SHAPE_BUCKETS,
        ),
        _count_terms(words, words.rows, length_bins[words.codes], LENGTH_BINS),
        _count_repeats(words, words.rows, hashes),
        _count_repeats(
            words,
            words.rows[1:][same_row],
            (splitmix64_mix(hashes[:-1]) + hashes[1:])[same_row],
        ),
    ]
    return np.hstack(
        [_l2_normalize(np.sqrt(group, dtype=np.float32)) for group in counts]
    )


def _collapse_lowercase_runs(words: pa.Array) -> pa.Array:
    """Collapse each run of a-z to one "a". This preserves shapes and leaves few distinct words for the slow regexes."""
    data, offsets = get_bytes_and_offsets(words)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    continues_run = is_lower & np.roll(is_lower, 1)
    continues_run[offsets[:-1]] = False
    keep_idx = np.flatnonzero(~continues_run)
    return to_binary_array(
        np.where(is_lower[keep_idx], ord("a"), data[keep_idx]),
        np.searchsorted(keep_idx, offsets),
    ).view(pa.string())


def _count_terms(
    words: Words,
    rows: np.ndarray,
    terms: np.ndarray,
    bins: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    return np.bincount(
        rows * bins + terms.astype(np.int64), weights, len(words.lengths) * bins
    ).reshape(-1, bins)


def _count_repeats(words: Words, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build a histogram of each text's items by their frequency in that text, using log2 bins (1, 2-3, 4-7, ...)."""
    keys, counts = np.unique(
        rows << 44 | (hashes >> 20).astype(np.int64), return_counts=True
    )
    return _count_terms(
        words,
        keys >> 44,
        np.minimum(np.log2(counts), REPEAT_BINS - 1),
        REPEAT_BINS,
        counts,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(EPSILON)
    )
