"""Language identification using one interpolated Kneser-Ney character model per language."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.llm.documents import normalize_text
from barflow.llm.frequent import most_frequent
from barflow.llm.ragged import (
    find_sorted,
    binary_to_matrix,
    lengths_to_offsets,
    parent_indices,
    matrix_to_binary,
)
from barflow.llm.tasks import (
    SharedBroadcast,
    split_batches,
    sliced_udf,
    partial_sum_by_keys,
)
from barflow.llm.words import GOLDEN_GAMMA, code_points, splitmix64_mix, split_words

UNDETERMINED = "und"
ALPHABET = (
    1 << 16
)  # the lowest order backs off to a uniform distribution over this many characters
CALIBRATION_FOLDS = (
    10  # one in this many texts is held out to calibrate the rejection thresholds
)
MAX_MODEL_NGRAMS = 3_000_000  # per order, across all languages; bounds what fitting collects to the driver
POINT_BYTES = 4  # bytes per code point in a serialized n-gram


@dataclass(frozen=True)
class HashArray:
    """Lookup table keyed by sorted hashes. An extra trailing value is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray, default: float) -> "HashArray":
        return cls(hashes, np.append(values, default).astype(np.float32))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, hashes)]


@dataclass(frozen=True)
class Language:
    name: str
    levels: list[
        tuple[HashArray, HashArray]
    ]  # per order: discounted probabilities and context backoff weights
    usual: float = (
        0.0  # median cross-entropy of texts in this language, in bits per character
    )
    limit: float = float(
        np.log2(ALPHABET)
    )  # texts with a higher cross-entropy are rejected

    @classmethod
    def fit(cls, name: str, ngrams: np.ndarray, counts: np.ndarray) -> "Language":
        """Fit a model from n-gram counts. Lower orders use continuation counts (distinct preceding characters)."""
        levels = []
        for order in range(ngrams.shape[1], 0, -1):
            hashes, first_idx, ngram_idx = np.unique(
                _hash(ngrams[:, :order]), return_index=True, return_inverse=True
            )
            ngrams, counts = ngrams[first_idx], np.bincount(
                ngram_idx, None if levels else counts
            )
            contexts, context_idx = np.unique(
                _hash(ngrams[:, 1:order]), return_inverse=True
            )
            n1, n2 = (np.count_nonzero(counts == frequency) for frequency in (1, 2))
            discount = _discount(n1, n2)
            totals = np.bincount(context_idx, counts)
            discounted = HashArray.of(
                hashes, (counts - discount) / totals[context_idx], default=0
            )
            levels.insert(
                0,
                (
                    discounted,
                    HashArray.of(
                        contexts,
                        discount * np.bincount(context_idx) / totals,
                        default=1,
                    ),
                ),
            )
        return cls(name, levels)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: SharedBroadcast[list[Language]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_ngrams: int = 100_000,
        false_rejection_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Train on every row of `docs` (text, lang) with a language label and at least one letter, including duplicates.

        Context totals, discounts and all lower orders are estimated from the unpruned n-gram counts. Only then is the
        highest order pruned to each language's `max_ngrams` most frequent n-grams for the broadcast. The probability
        mass of pruned n-grams is added to their context's backoff weight.

        Rejection is calibrated on held-out texts. A language's threshold lies two thirds of the way from the
        cross-entropy of its texts to what they would score if it were unknown, which accepts a mix of two known
        languages. The threshold is raised if it would reject more than `false_rejection_rate` of those texts.
        """
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        labelled = docs.select(
            normalize_text().alias("text"), F.col("lang").cast("string")
        ).dropna(subset="lang")
        counts = _count_ngrams(
            labelled.withColumn("held_out", is_held_out), order, max_ngrams
        )
        calibration_models = SharedBroadcast(
            docs.sparkSession, _fit_languages(*counts, "seen", order)
        )
        thresholds = _calibrate(
            labelled.filter(is_held_out), calibration_models, false_rejection_rate
        )
        languages = [
            replace(model, **thresholds.get(model.name, {}))
            for model in _fit_languages(*counts, "total", order)
        ]
        return cls(SharedBroadcast(docs.sparkSession, languages))

    def identify(self, text: Column | str = "text") -> Column:
        """Classify `text`, returning a struct of `lang`, `score`, `cross_entropy` (bits per character) and `accepted`.

        `lang` is the language with the lowest cross-entropy, with ties broken by name. The text is accepted if that
        value is within the language's threshold. `score` (0 to 1) is the language's posterior times a goodness of fit:
        0.99 for a typical text and 0.5 at the threshold. A null text or one without letters is labelled "und", scores 0
        and is rejected. The same applies to every text if no language was trained.
        """
        broadcast = self.languages
        return_type = (
            "lang string, score double, cross_entropy double, accepted boolean"
        )
        return sliced_udf(
            lambda texts: _identify_languages(texts, broadcast.value), return_type
        )(normalize_text(text))


def cross_entropies(
    texts: pa.Array, languages: list[Language]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per predicted character by language and text, and the number of predicted characters per text."""
    words = split_words(texts)
    ngrams, codes, word_idx = _character_ngrams(
        words.distinct, len(languages[0].levels)
    )
    probabilities = np.full((len(languages), len(ngrams)), 1 / ALPHABET)
    for level in range(ngrams.shape[1]):
        hashes, ngram_idx = np.unique(
            _hash(ngrams[:, : level + 1]), return_inverse=True
        )
        contexts, context_idx = np.unique(
            _hash(ngrams[:, 1 : level + 1]), return_inverse=True
        )
        for row, language in zip(probabilities, languages):
            discounted, backoff = language.levels[level]
            row[:] = (
                discounted[hashes][ngram_idx] + backoff[contexts][context_idx] * row
            )

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            words.rows,
            np.bincount(word_idx, values, len(words.distinct))[words.codes],
            len(texts),
        )

    lengths = sum_per_text(None)
    return (
        np.array([sum_per_text(bits[codes]) for bits in -np.log2(probabilities)])
        / np.maximum(lengths, 1),
        lengths,
    )


def _identify_languages(texts: pa.Array, languages: list[Language]) -> pa.StructArray:
    is_scored = np.zeros(len(texts), bool)
    best_idx, (min_entropy, scores, thresholds) = np.zeros(len(texts), int), np.zeros(
        (3, len(texts))
    )
    if languages:
        entropies, lengths = cross_entropies(texts, languages)
        is_scored = lengths > 0
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        medians, thresholds = np.array(
            [(language.usual, language.limit) for language in languages]
        )[best_idx].T
        fit_scores = 0.5 + 0.5 * np.tanh(
            np.arctanh(0.98)
            * (thresholds - min_entropy)
            / np.maximum(thresholds - medians, 0.01)
        )
        scores = fit_scores / np.exp2((min_entropy - entropies) * lengths).sum(axis=0)
    names = pa.array([UNDETERMINED, *(language.name for language in languages)]).take(
        is_scored * (best_idx + 1)
    )
    columns = [
        names,
        pa.array(scores * is_scored),
        pa.array(min_entropy, mask=~is_scored),
        pa.array(is_scored & (min_entropy <= thresholds)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang", "score", "cross_entropy", "accepted"]
    )


def _character_ngrams(
    words: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the n-grams that predict each lowercased letter and the end of each run of letters (code point 0).

    Returns the distinct n-grams, last character first, and the n-gram index and word index of each occurrence.
    """
    # Surrounding punctuation carries no signal, and trimming it lets most words skip the slow regex.
    words = pc.utf8_lower(pc.ascii_trim(words, punctuation))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    # A combining mark belongs to a word only if it follows a letter.
    letters = pc.replace_substring_regex(
        words.filter(has_non_alpha), r"^\P{L}+|[^\p{L}\p{M}]\P{L}*", "\0"
    )
    chars, lengths = code_points(pc.replace_with_mask(words, has_non_alpha, letters))
    history = [np.insert(chars, lengths_to_offsets(lengths)[1:], 0)]
    history.append(np.roll(history[0], 1))
    while len(history) < order:
        history.append(np.roll(history[-1], 1) * (history[1] != 0))
    target_idx = np.flatnonzero(history[0] | history[1])
    keys = np.zeros(len(history[0]), np.uint64)
    for lag, column in enumerate(history[:order]):
        # Three 21-bit code points pack into a 64-bit key; beyond that, the key has to be hashed.
        keys = splitmix64_mix(keys) if lag >= 3 else np.left_shift(keys, 21, out=keys)
        keys += column
    encoded = pa.array(keys[target_idx]).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    example_idx = np.zeros(len(encoded.dictionary), int)
    example_idx[codes] = target_idx
    return (
        np.array([column[example_idx] for column in history[:order]]).T,
        codes,
        parent_indices(lengths + 1)[target_idx],
    )


def _hash(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN_GAMMA, np.uint64)
    for column in ngrams.T:
        hashes = splitmix64_mix(hashes + column)
    return hashes


def _discount(n1: int, n2: int) -> float:
    """Estimate the Kneser-Ney discount from the number of n-grams seen exactly once (`n1`) and twice (`n2`)."""
    return (1 + n1) / (1 + n1 + 2 * (1 + n2))


def _count_ngrams(
    labelled: DataFrame, order: int, max_ngrams: int
) -> tuple[pa.Table, pa.Table, dict[str, Row]]:
    """Collect the n-gram statistics needed for fitting, over all texts (`total`) and the training split (`seen`).

    Returns each language's most frequent n-grams with their counts and context totals, all (n-1)-grams with their
    continuation counts, and the number of n-grams seen exactly once and twice per language.
    """

    def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))]
                ):
                    words = split_words(chunk["text"])
                    ngrams, codes, word_idx = _character_ngrams(words.distinct, order)
                    is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)[
                        words.rows
                    ]
                    columns = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": matrix_to_binary(ngrams),
                    }
                    for name, word_codes in (
                        ("total", words.codes),
                        ("seen", words.codes[is_train]),
                    ):
                        word_counts = np.bincount(
                            word_codes, minlength=len(words.distinct)
                        )[word_idx]
                        columns[name] = np.bincount(
                            codes, word_counts, len(ngrams)
                        ).astype(np.int64)
                    yield pa.table(columns)

    schema = "lang string, ngram binary, total bigint, seen bigint"
    counts = labelled.mapInArrow(
        lambda batches: partial_sum_by_keys(partial_counts(batches), ["lang", "ngram"]),
        schema,
    )

    def agg_exprs(agg_fn: Callable[[Column], Column], prefix: str = "") -> list[Column]:
        return [agg_fn(F.col(name)).alias(prefix + name) for name in ("total", "seen")]

    counts = materialize(counts.groupBy("lang", "ngram").agg(*agg_exprs(F.sum)))
    lower_ngram, context = (
        F.substring("ngram", 1 + offset * POINT_BYTES, (order - 1) * POINT_BYTES)
        for offset in (0, 1)
    )
    context_totals = counts.groupBy("lang", context.alias("context")).agg(
        *agg_exprs(F.sum, "context_")
    )
    top_ngrams = most_frequent(
        counts, "ngram", "total", max_ngrams, group=F.col("lang")
    )
    top_ngrams = (
        top_ngrams.withColumn("context", context)
        .join(context_totals, ["lang", "context"])
        .drop("context")
    )
    continuation_counts = counts.groupBy("lang", lower_ngram.alias("ngram")).agg(
        *agg_exprs(lambda count: F.count_if(count > 0))
    )
    count_of_counts = counts.groupBy("lang").agg(
        *agg_exprs(
            lambda count: F.array(F.count_if(count == 1), F.count_if(count == 2))
        )
    )
    highest_order = top_ngrams.limit(MAX_MODEL_NGRAMS + 1).toArrow()
    lower_order = continuation_counts.limit(MAX_MODEL_NGRAMS + 1).toArrow()
    if len(highest_order) > MAX_MODEL_NGRAMS:
        raise ValueError(
            f"The languages have more than {MAX_MODEL_NGRAMS} n-grams together; lower max_ngrams."
        )
    if len(lower_order) > MAX_MODEL_NGRAMS:
        raise ValueError(
            f"The languages have more than {MAX_MODEL_NGRAMS} {order - 1}-grams together; lower order."
        )
    return (
        highest_order,
        lower_order,
        {row["lang"]: row for row in count_of_counts.collect()},
    )


def _fit_languages(
    highest_order: pa.Table,
    lower_order: pa.Table,
    count_of_counts: dict[str, Row],
    count_col: str,
    order: int,
) -> list[Language]:
    highest_order, lower_order, languages = (
        highest_order.filter(pc.field(count_col) > 0),
        lower_order.filter(pc.field(count_col) > 0),
        [],
    )
    for name in sorted(lower_order["lang"].unique().to_pylist()):
        lang_highest, lang_lower = (
            table.filter(pc.field("lang") == name)
            for table in (highest_order, lower_order)
        )
        levels = Language.fit(
            name,
            binary_to_matrix(lang_lower["ngram"], np.uint32, order - 1),
            lang_lower[count_col].to_numpy(),
        ).levels
        ngrams = binary_to_matrix(lang_highest["ngram"], np.uint32, order)
        discounted = (
            lang_highest[count_col].to_numpy()
            - _discount(*count_of_counts[name][count_col])
        ) / lang_highest[f"context_{count_col}"].to_numpy()
        hashes, first_idx = np.unique(_hash(ngrams), return_index=True)
        contexts, context_idx = np.unique(
            _hash(ngrams[first_idx, 1:]), return_inverse=True
        )
        backoff = HashArray.of(
            contexts, 1 - np.bincount(context_idx, discounted[first_idx]), default=1
        )
        languages.append(
            Language(
                name,
                [
                    *levels,
                    (HashArray.of(hashes, discounted[first_idx], default=0), backoff),
                ],
            )
        )
    return languages


def _calibrate(
    held_out: DataFrame,
    models: SharedBroadcast[list[Language]],
    false_rejection_rate: float,
) -> dict[str, dict]:
    """Return the median cross-entropy and rejection threshold of every language that has held-out texts."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([language.name for language in models.value], pa.string())
        for chunk in split_batches(
            batch.filter(pc.is_in(batch["lang"], names)) for batch in batches
        ):
            entropies, lengths = cross_entropies(chunk["text"], models.value)
            label_idx = pc.index_in(chunk["lang"], names).to_numpy(), np.arange(
                len(chunk)
            )
            label_entropy, entropies[label_idx] = entropies[label_idx], np.log2(
                ALPHABET
            )
            # Round to bound the number of distinct values that an exact percentile keeps in memory.
            columns = {
                "lang": chunk["lang"],
                "own": np.ceil(label_entropy * 100) / 100,
                "foreign": entropies.min(axis=0).round(2),
            }
            yield pa.record_batch(columns).filter(lengths > 0)

    scores_by_lang = held_out.mapInArrow(
        score_batches, "lang string, own double, foreign double"
    ).groupBy("lang")
    threshold = F.greatest(
        (F.median("own") + 2 * F.median("foreign")) / 3,
        F.percentile("own", 1 - false_rejection_rate),
    )
    rows = scores_by_lang.agg(
        F.median("own").alias("usual"), threshold.alias("limit")
    ).collect()
    return {row["lang"]: {"usual": row["usual"], "limit": row["limit"]} for row in rows}
