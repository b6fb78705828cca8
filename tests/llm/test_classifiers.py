"""Tests for the quality, toxicity and language classifiers. The junk text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import language_id, queries, tasks
from barflow.llm.frequent import most_frequent
from barflow.llm.language_id import Language, LanguageIdentifier, cross_entropies
from barflow.llm.quality import QualityClassifier, Voters
from barflow.llm.toxicity import ToxicityClassifier, term_features
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_frame,
    values,
    with_clashing_columns,
)

JUNK_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 40),
]
INSULTS = ["blorfhead", "snarglebrain", "dweezil", "grumpkin"]


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id bigint, label int")


def append_insults(rng: random.Random, text: str) -> str:
    return " ".join([text, *rng.choices(INSULTS, k=3)])


def held_out_rows(scores_df, data_dir: str, table_name: str):
    scores_df = scores_df.toPandas()
    assert sorted(scores_df["doc_id"]) == sorted(
        read_frame(data_dir, "documents")["doc_id"]
    )
    assert scores_df["score"].between(0, 1).all()
    return scores_df[scores_df["held_out"]].merge(
        read_frame(data_dir, table_name), on="doc_id"
    )


def test_knn_votes_match_brute_force_and_include_ties():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(340, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:300]
    query_vectors = vectors[300:]
    labels = rng.integers(0, 2, 300).astype(float)
    neighbours = [
        (cosines, np.argsort(-cosines)[:5])
        for cosines in query_vectors @ train_vectors.T
    ]
    expected = [
        np.average(labels[top_k], weights=cosines[top_k])
        for cosines, top_k in neighbours
    ]
    assert Voters(None, None, train_vectors, labels, 5).vote(
        query_vectors
    ) == pytest.approx(expected)
    assert Voters(None, None, train_vectors[[0] * 4], np.array([1.0, 0, 0, 0]), 2).vote(
        train_vectors[:1]
    ) == pytest.approx([0.25])


def test_quality_detects_unseen_junk_and_scores_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        (
            JUNK_TRANSFORMS[n % 3](generate_prose(rng, 80))
            if n % 4 == 0
            else generate_prose(rng, 80)
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (201, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(
        spark,
        texts + EDGE_CASE_TEXTS,
        [*range(240), None, *[2000] * (len(EDGE_CASE_TEXTS) - 1)],
    )
    docs = with_clashing_columns(docs, "label", "terms", "score")
    classifier = QualityClassifier.fit(
        docs, make_labels_df(spark, labels), max_examples=150
    )
    knn_model = classifier.voters.value
    scores = values(docs, classifier.score())
    assert len(knn_model.labels) == 150
    assert [score >= 0.5 for score in scores[200:240]] == [
        n % 4 > 0 for n in range(200, 240)
    ]
    assert scores[240:243] == [knn_model.labels.mean()] * 3
    assert all(0 <= score <= 1 for score in scores)


def test_quality_score_is_neutral_without_labels(spark):
    classifier = QualityClassifier.fit(documents(spark, []), make_labels_df(spark, []))
    assert values(documents(spark, ["some text", None]), classifier.score()) == [
        0.5,
        0.5,
    ]
    assert values(documents(spark, []), classifier.score()) == []


def test_quality_on_held_out_labels(spark, tables):
    held_out_df = held_out_rows(queries.quality_scores(spark, tables), tables, "labels")
    assert (held_out_df["predicted"] == held_out_df["quality"]).groupby(
        held_out_df["quality"]
    ).mean().min() >= 0.9


def test_toxicity_detects_unlabelled_positives(spark):
    rng = random.Random(0)
    texts = [
        (
            append_insults(rng, generate_prose(rng, 40))
            if n % 5 == 0
            else generate_prose(rng, 40)
        )
        for n in range(500)
    ]
    docs = documents(
        spark,
        texts + EDGE_CASE_TEXTS,
        [*range(500), None, *[2000] * (len(EDGE_CASE_TEXTS) - 1)],
    )
    docs = with_clashing_columns(docs, "positive", "unlabelled", "features")
    positives_df = make_labels_df(
        spark, [(n, 1) for n in [*range(0, 100, 5), 0, None, 999]]
    )
    classifier = ToxicityClassifier.fit(docs, positives_df, prior=0.2, max_examples=400)
    scores = values(docs, classifier.score())
    assert [score >= 0.3 for score in scores[:500]] == [n % 5 == 0 for n in range(500)]
    assert set(scores[500:]) == {min(scores)}
    obfuscated_texts = [
        append_insults(rng, generate_prose(rng, 50_000)),
        "“BLORFHEADS”, you-dweezils… Grumpkin!",
    ]
    assert min(values(documents(spark, obfuscated_texts), classifier.score())) > 0.5


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark):
    rng = random.Random(0)
    texts = [
        (
            append_insults(rng, generate_prose(rng, 40))
            if n % 5 == 0
            else generate_prose(rng, 40)
        )
        for n in range(500)
    ]
    long_text = append_insults(rng, generate_prose(rng, 5000, "br"))

    def fit_and_score(num_copies: int, labelled_copy_ids: range) -> list[float]:
        positives_df = make_labels_df(
            spark, [(n, 1) for n in [*range(0, 100, 5), *labelled_copy_ids]]
        )
        classifier = ToxicityClassifier.fit(
            documents(spark, texts + [long_text] * num_copies), positives_df, prior=0.2
        )
        return values(documents(spark, texts), classifier.score())

    scores_with_duplicates = fit_and_score(300, range(501, 800, 3))
    assert [score >= 0.3 for score in scores_with_duplicates] == [
        n % 5 == 0 for n in range(500)
    ]
    assert scores_with_duplicates == pytest.approx(fit_and_score(1, range(500, 501)))


def test_toxicity_features_include_all_significant_terms(spark):
    rng = random.Random(0)
    insults = [f"z{n:04}" for n in range(1500)]
    texts = [
        " ".join(rng.sample(insults, 1200)) if n < 20 else generate_prose(rng, 40)
        for n in range(200)
    ]
    classifier = ToxicityClassifier.fit(
        documents(spark, texts), make_labels_df(spark, [(n, 1) for n in range(20)]), 0.1
    )
    assert term_features(pa.array(insults), classifier.model.value.terms)[
        1
    ].tolist() == [2] * len(insults)


@pytest.mark.parametrize("texts", [[], ["nothing is confirmed"]])
def test_toxicity_falls_back_to_prior_without_positive_labels(spark, texts):
    classifier = ToxicityClassifier.fit(
        documents(spark, texts), make_labels_df(spark, []), prior=0.1
    )
    assert values(
        documents(spark, ["any text", None]), classifier.score()
    ) == pytest.approx([0.1, 0.1])


def test_toxicity_on_held_out_labels(spark, tables):
    held_out_df = held_out_rows(
        queries.toxicity_scores(spark, tables), tables, "labels"
    )
    false_positive_rate, recall = held_out_df.groupby("toxic")["predicted"].mean()
    assert false_positive_rate <= 0.03 and recall >= 0.6


def test_kneser_ney_matches_hand_computed_model():
    # Bigrams of "a" (three times) and "ab" (once), with characters in reverse order; 0 marks a word boundary.
    ngrams = np.array([[97, 0], [0, 97], [98, 97], [0, 98]], np.uint32)
    counts = np.array([4, 3, 1, 1])
    unigram_discount, bigram_discount = 3 / 7, 3 / 5
    p_letter, p_boundary = (
        (
            continuation_count
            - unigram_discount
            + 3 * unigram_discount / language_id.ALPHABET
        )
        / 4
        for continuation_count in (1, 2)
    )
    p_b_given_start = bigram_discount / 4 * p_letter
    p_end_given_b = 1 - bigram_discount + bigram_discount * p_boundary
    entropies, lengths = cross_entropies(
        pa.array(["B, 7"]), [Language.fit("x", ngrams, counts)]
    )
    assert (entropies.item(), lengths.item()) == (
        pytest.approx(-np.log2(p_b_given_start * p_end_given_b) / 2),
        2,
    )


@pytest.mark.parametrize("order, max_ngrams", [(4, 100), (4, 100_000), (1, 5)])
def test_kneser_ney_is_estimated_from_all_ngrams_before_pruning(
    spark, order, max_ngrams
):
    rng = random.Random(0)
    texts = [generate_prose(rng, 20) for _ in range(30)] + ["漢字"]
    ngrams, codes, _ = language_id._character_ngrams(
        pa.array(" ".join(texts).split()), order
    )
    unpruned_model = Language.fit("ka", ngrams, np.bincount(codes))
    [fitted_model] = LanguageIdentifier.fit(
        documents(spark, texts, lang=["ka"] * 31), order, max_ngrams
    ).languages.value
    for level, expected_level in zip(
        fitted_model.levels[:-1], unpruned_model.levels[:-1], strict=True
    ):
        for table, expected in zip(level, expected_level):
            assert table[expected.hashes] == pytest.approx(expected.values[:-1])
    retained_probs, backoff_weights = fitted_model.levels[-1]
    assert (
        0.8 * min(max_ngrams, len(ngrams)) <= len(retained_probs.hashes) <= max_ngrams
    )
    assert retained_probs.values[:-1] == pytest.approx(
        unpruned_model.levels[-1][0][retained_probs.hashes]
    )
    contexts, context_indices = np.unique_inverse(language_id._hash(ngrams[:, 1:]))
    assert np.bincount(
        context_indices, retained_probs[language_id._hash(ngrams)]
    ) + backoff_weights[contexts] == pytest.approx(1)


def test_language_id_detects_known_languages_and_rejects_unknown(spark):
    rng = random.Random(0)
    langs = ["ka", "br", "el"] * 60
    train_df = documents(
        spark,
        [generate_prose(rng, 60, lang) for lang in langs] + [None, "qux"],
        lang=langs + ["ka", None],
    )
    identifier = LanguageIdentifier.fit(
        with_clashing_columns(train_df, "held_out", "ngram")
    )
    texts = [
        generate_prose(rng, num_words, lang)
        for num_words in (4, 20_000)
        for lang in ("ka", "br", "el", "qu")
    ]
    predictions = values(
        documents(spark, texts + EDGE_CASE_TEXTS + ["́ 1́"]), identifier.identify()
    )
    assert [
        prediction.accepted and prediction.lang for prediction in predictions[:8]
    ] == ["ka", "br", "el", False] * 2
    assert [prediction.score > 0.5 for prediction in predictions[:8]] == [
        True,
        True,
        True,
        False,
    ] * 2
    assert [
        n
        for n, prediction in enumerate(predictions[8:])
        if prediction == ("und", 0, None, False)
    ] == [0, 1, 2, 4, 10]


def test_language_id_breaks_ties_by_name_and_returns_und_when_untrained(spark):
    tied_identifier = LanguageIdentifier.fit(
        documents(spark, ["same text"] * 2, lang=["b", "a"])
    )
    [prediction] = values(documents(spark, ["same"]), tied_identifier.identify())
    assert prediction.lang == "a" and prediction.score <= 0.5
    untrained_identifier = LanguageIdentifier.fit(
        documents(spark, [], lang=pa.array([], pa.string()))
    )
    assert values(documents(spark, ["text"]), untrained_identifier.identify()) == [
        ("und", 0, None, False)
    ]
    assert values(documents(spark, []), tied_identifier.identify()) == []


def test_language_id_on_held_out_documents(spark, tables):
    held_out_df = held_out_rows(
        queries.document_languages(spark, tables), tables, "documents"
    )
    assert (
        held_out_df["lang_pred"] == held_out_df["lang"]
    ).mean() >= 0.98 and held_out_df["accepted"].mean() >= 0.98


def test_most_frequent_keeps_top_items_per_group_with_ties(spark):
    counts_df = spark.range(4000).selectExpr(
        "id", "string(id % 2) AS lang", "if(id < 20 AND id % 2 = 0, 50, 1) AS n"
    )
    top_items_df = most_frequent(
        counts_df, "id", "n", 500, counts_df["lang"]
    ).toPandas()
    assert top_items_df.groupby("lang").size().between(440, 500).tolist() == [
        True,
        True,
    ]
    assert (top_items_df["n"] == 50).sum() == 10


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.SharedBroadcast(spark, np.zeros(100))
