"""A toxicity classifier trained by non-negative positive-unlabelled (nnPU) learning, which needs no negative labels.

Uses the risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    sample_by_id,
    normalize_text,
)
from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from barflow.llm.tasks import (
    SharedBroadcast,
    split_batches,
    sliced_udf,
    partial_sum_by_keys,
)
from barflow.llm.words import Words, hash_strings, splitmix64_mix, split_words

STEM_LETTERS = 5  # a word's prefix is also a term, so that unseen inflections of a known word still match
MIN_EVIDENCE = 5.4  # log-likelihood ratio at which a term's over-representation in toxic texts is significant at 0.1%
STEPS, STEP_SIZE = 400, 0.1
WEIGHT_DECAY = 0.05  # relative to the loss weight of one positive example

FEATURE_DTYPE = np.dtype([("term", "<i4"), ("value", "<f4")])
_PUNCTUATION_AS_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)


@dataclass(frozen=True)
class TermModel:
    """A linear model over log-scaled term counts. Weights are non-negative, so benign padding cannot lower a score."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, lengths = term_features(texts, self.terms)
        weighted_sums = np.bincount(
            parent_indices(lengths),
            self.weights[features["term"]] * features["value"],
            len(texts),
        )
        return _sigmoid(self.bias + weighted_sums)


@dataclass(frozen=True)
class ToxicityClassifier:
    model: SharedBroadcast[TermModel]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        max_examples: int = 20_000,
    ) -> "ToxicityClassifier":
        """Train with the documents in `toxic_ids` (doc_id) as confirmed positives and all documents as unlabelled data.

        Duplicate texts count once and are positive if any copy is. `prior` is the fraction of distinct texts that are
        toxic. The features are all terms that corpus-wide counts show to be significantly over-represented in the
        positives. The model is fitted on deterministic samples of at most `max_examples` positive and as many
        unlabelled texts. Duplicate ids keep their lexicographically smallest text, and null ids are ignored. If there
        are no positives, every text scores `prior`.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior must lie between 0 and 1.")
        docs = deduplicate_by_id(select_id_and_text(docs))
        id_mapping = _with_canonical_id(docs)
        canonical_ids = id_mapping.filter("doc_id = first_id").select("doc_id")
        duplicate_ids = materialize(
            id_mapping.filter("doc_id != first_id").select("doc_id")
        )
        positive_ids = id_mapping.join(
            toxic_ids.select("doc_id"), "doc_id", "semi"
        ).select(F.col("first_id").alias("doc_id"))
        positives = sample_by_id(positive_ids.distinct(), max_examples)
        unlabelled = sample_by_id(canonical_ids, max_examples)
        flagged_docs = _flag_sampled_docs(
            docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti"),
            positives,
            "positive",
        )
        terms = _select_significant_terms(
            flagged_docs, positives.count() / max(canonical_ids.count(), 1)
        )

        def encode_features(texts: pa.Array) -> pa.Array:
            features, lengths = term_features(texts, terms)
            return to_binary_array(
                features.view(np.uint64), lengths_to_offsets(lengths)
            )

        examples = _flag_sampled_docs(flagged_docs, unlabelled, "unlabelled").filter(
            "positive OR unlabelled"
        )
        examples = examples.withColumn(
            "features", sliced_udf(encode_features, "binary")("text")
        ).drop("text")
        table = examples.toArrow().sort_by("doc_id")
        # The logistic loss is robust to an underestimated prior, and the bounded sigmoid loss to an overestimated one.
        parameters = np.mean(
            [
                minimise_risk(table, len(terms), prior, loss_fn)
                for loss_fn in (logistic_loss, sigmoid_loss)
            ],
            0,
        )
        return cls(
            SharedBroadcast(
                docs.sparkSession, TermModel(terms, parameters[:-1], parameters[-1])
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, using only the text. Null and empty texts get the minimum score."""
        model = self.model
        return sliced_udf(lambda texts: pa.array(model.value.scores(texts)), "double")(
            normalize_text(text)
        )


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalised `text` column, used as a deduplication key."""
    return F.unhex(F.sha2(normalize_text(), 256))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative for the negative (non-toxic) class. Negate `margins` for the positive class."""
    return np.logaddexp(0, margins), _sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _sigmoid(margins), _sigmoid(margins) * _sigmoid(-margins)


def minimise_risk(
    examples: pa.Table, num_terms: int, prior: float, loss_fn: Callable
) -> np.ndarray:
    """Minimise the nnPU risk with Adam and return the weights followed by the bias. The risk is

        prior * (loss of the positives as toxic)
        + max(0, loss of the unlabelled as non-toxic - prior * (loss of the positives as non-toxic)).

    The second term estimates the negative-class risk. If the estimate falls below zero, the model is overfitting the
    positives, so the next step performs gradient ascent on it instead.
    """
    prior = np.clip(prior, 1e-9, 1 - 1e-9)
    parameters = np.append(np.zeros(num_terms), np.log(prior / (1 - prior)))
    is_positive = examples["positive"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    if not is_positive.any():
        return parameters
    data, offsets = get_bytes_and_offsets(examples["features"].combine_chunks())
    rows = parent_indices(np.diff(offsets) // FEATURE_DTYPE.itemsize)
    columns = data.view(FEATURE_DTYPE)["term"].astype(np.intp)
    values = data.view(FEATURE_DTYPE)["value"].astype(float)
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        margins = parameters[-1] + np.bincount(
            rows, parameters[columns] * values, len(examples)
        )
        losses, loss_grads = loss_fn(margins)
        is_overfitting = neg_weights @ losses < 0
        margin_grads = (
            -neg_weights * loss_grads
            if is_overfitting
            else neg_weights * loss_grads - pos_weights * loss_fn(-margins)[1]
        )
        decay = WEIGHT_DECAY * pos_weights.max() * parameters[:-1]
        gradient = np.append(
            np.bincount(columns, margin_grads[rows] * values, num_terms) + decay,
            margin_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= STEP_SIZE * (1 - step / STEPS) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters


def term_features(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse (term index, 1 + ln(count)) features for `terms`, and the number of features per text."""
    words, hashes = _hash_terms(texts)
    term_indices = find_sorted(terms, hashes.ravel()).reshape(hashes.shape)
    hits = np.flatnonzero((term_indices >= 0).any(axis=0)[words.codes])
    columns = term_indices[:, words.codes[hits]]
    pairs, counts = np.unique(
        (words.rows[hits] << 32 | columns)[columns >= 0], return_counts=True
    )
    features = np.empty(len(pairs), FEATURE_DTYPE)
    features["term"], features["value"] = pairs & 0xFFFFFFFF, 1 + np.log(counts)
    return features, np.bincount(pairs >> 32, minlength=len(texts))


def _hash_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and two rows of hashes: each distinct word (lowercased, without punctuation) and its stem."""
    data, offsets = get_bytes_and_offsets(texts)
    words = split_words(
        to_binary_array(_PUNCTUATION_AS_SPACE[data], offsets).view(pa.string())
    )
    cleaned = pc.utf8_lower(words.distinct)
    non_alnum = pc.invert(pc.utf8_is_alnum(cleaned))
    cleaned = pc.replace_with_mask(
        cleaned,
        non_alnum,
        pc.replace_substring_regex(cleaned.filter(non_alnum), r"[\p{P}\p{Cf}]+", ""),
    )
    stems = pc.utf8_slice_codeunits(cleaned, 0, STEM_LETTERS)
    return words, np.stack(
        [hash_strings(cleaned), splitmix64_mix(hash_strings(stems))]
    ).view(np.int64)


def _with_canonical_id(docs: DataFrame) -> DataFrame:
    """Map each `doc_id` to `first_id`, the smallest id with the same text. Shuffles digests rather than full texts."""
    digests = materialize(docs.select("doc_id", text_digest().alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1").drop("copies"))
    first_id = F.coalesce("first_id", "doc_id").alias("first_id")
    return materialize(
        digests.join(duplicate_groups, "digest", "left").select("doc_id", first_id)
    )


def _select_significant_terms(
    flagged_docs: DataFrame, positive_rate: float
) -> np.ndarray:
    """Return the terms that occur in significantly more positive documents than their document frequency predicts."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_keys(
            map(_document_frequencies, split_batches(batches)), ["term"]
        )

    partial_counts = flagged_docs.select("text", "positive").mapInArrow(
        count_frequencies, "term bigint, documents bigint, seen bigint"
    )
    observed = F.sum("seen")
    expected = F.sum("documents") * positive_rate
    llr = F.when(
        observed > expected,
        observed * F.log(F.try_divide(observed, expected)) - observed + expected,
    )
    significant_terms = (
        partial_counts.groupBy("term")
        .agg(llr.alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())


def _document_frequencies(batch: pa.RecordBatch) -> pa.Table:
    words, hashes = _hash_terms(batch["text"])
    terms, codes = np.unique(hashes, return_inverse=True)
    pairs = np.sort(codes[:, words.codes] << 32 | words.rows, axis=None)
    pairs = pairs[find_runs(pairs)[0]]
    is_positive = batch["positive"].to_numpy(zero_copy_only=False)[pairs & 0xFFFFFFFF]
    doc_counts, positive_counts = (
        np.bincount(keys >> 32, minlength=len(terms))
        for keys in (pairs, pairs[is_positive])
    )
    return pa.table({"term": terms, "documents": doc_counts, "seen": positive_counts})


def _flag_sampled_docs(docs: DataFrame, sample: DataFrame, flag_col: str) -> DataFrame:
    return docs.join(
        F.broadcast(sample.withColumn(flag_col, F.lit(True))), "doc_id", "left"
    ).fillna({flag_col: False})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
