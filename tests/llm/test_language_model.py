import itertools
import math
import random
import re
from collections import Counter, defaultdict
from importlib import resources

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import elias_fano, language_model, parcels, queries
from barflow.llm.language_model import LanguageModel
from barflow.llm.ngram_trie import (
    WILDCARD_ID,
    COST_UNIT,
    Smoothing,
    Trie,
    serialize_trie,
    distinct,
    stack_ngrams,
    quantise,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_sql,
    with_clashing_columns,
)

END_TOKEN = " end"


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()),
        END_TOKEN,
    ]


def brute_force_scores(train_texts: list, texts: list) -> list[float]:
    """Score texts with a dictionary-based reference model that applies the same quantisation as the trie."""
    smoothing = Smoothing()
    unigram_counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)

    def extract_trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *tokenize(text)]
        return zip(tokens, tokens[1:], tokens[2:])

    counts_by_context = defaultdict(Counter)
    for (w1, w2, word), count in Counter(
        trigram for text in train_texts for trigram in extract_trigrams(text)
    ).items():
        counts_by_context[w1, w2][word] = count
        counts_by_context[w2,][word] += 1

    def compute_backoff_weight(context):
        next_word_counts = counts_by_context[context]
        return (smoothing.strength + smoothing.discount * len(next_word_counts)) / (
            next_word_counts.total() + smoothing.strength
        )

    def compute_probability(context, word):
        if not context:
            return (unigram_counts[word] + 0.1) / smoothed_total
        discounted_prob = (counts_by_context[context][word] - smoothing.discount) / (
            counts_by_context[context].total() + smoothing.strength
        )
        return discounted_prob + compute_backoff_weight(context) * compute_probability(
            context[1:], word
        )

    def compute_cost(context, word):
        if context and word not in counts_by_context[context]:
            return int(quantise(compute_backoff_weight(context))) ** 2 + compute_cost(
                context[1:], word
            )
        return int(quantise(compute_probability(context, word))) ** 2

    return [
        -COST_UNIT
        * sum(
            count * compute_cost(trigram[:2], trigram[2])
            for trigram, count in Counter(extract_trigrams(text)).items()
        )
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**40)),
    st.lists(st.integers(0, 60) | st.integers(0, 2**41)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_exact_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_packets_round_trip_arbitrary_int64_values(monkeypatch):
    monkeypatch.setattr(parcels, "NGRAMS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    destinations = rng.integers(0, 7, 500) * 100_000
    ngrams = stack_ngrams(*rng.integers(0, WILDCARD_ID + 1, (3, 500)))
    ngrams = np.where(
        rng.random((3, 500)) < 0.3, rng.integers(-(2**63), 2**63 - 1, (3, 500)), ngrams
    )
    values = rng.integers(-(2**63), 2**63 - 1, (2, 500))
    batches = parcels.decode_packets(
        parcels.encode_packets(destinations, ngrams, *values)["payload"].to_pylist()
    )
    decoded = np.hstack(list(map(np.vstack, batches)))
    assert (
        decoded == np.vstack([ngrams, values])[:, np.argsort(destinations, stable=True)]
    ).all()


def test_distinct_sorts_ngrams_when_ids_overflow_packed_key():
    ids = [0, WILDCARD_ID - 1, -(2**63), -1, WILDCARD_ID + 1, 2**63 - 1]
    ngrams = np.array(list(itertools.product(ids, repeat=3))).T
    assert distinct(np.hstack([ngrams[:, ::-1], ngrams]))[0].tolist() == ngrams.tolist()


def test_trie_is_compact_and_probabilities_sum_to_one():
    word_ids = np.random.default_rng(0).zipf(1.3, 50_000) % 500
    unigram_probs = (np.bincount(word_ids, minlength=510) + 0.1) / (len(word_ids) + 51)
    trigrams, inverse_indices = distinct(
        stack_ngrams(word_ids[:-2], word_ids[1:-1], word_ids[2:])
    )
    trie_bytes = serialize_trie(
        trigrams, np.bincount(inverse_indices), unigram_probs, Smoothing()
    )
    assert len(trie_bytes) < 5 * trigrams.shape[1]
    trie = Trie(np.frombuffer(trie_bytes, np.uint8))
    for w1, w2 in [(1, 1), (2, 7), (505, 1), (1, 505), (505, 506)]:
        costs = trie.costs(
            stack_ngrams(w1, w2, np.arange(510)), quantise(unigram_probs)
        )
        assert np.sum(10 ** (-COST_UNIT * costs)) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "shard_tokens, mounted", [(1 << 20, True), (300, True), (300, False)]
)
def test_scores_match_brute_force_regardless_of_sharding(
    spark, tmp_path, monkeypatch, shard_tokens, mounted
):
    rng = random.Random(1)
    train_texts = [
        generate_prose(rng, 40) + " of the" * 9 + " of the " + generate_prose(rng, 3)
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts = (
        train_texts[60:]
        + [generate_prose(rng, 50) for _ in range(20)]
        + ["never seen words"]
    )
    model_dir = str(tmp_path / "a model 100%")
    LanguageModel.fit(
        documents(spark, train_texts), model_dir, shard_tokens=shard_tokens
    )
    if not mounted:
        monkeypatch.setattr(
            language_model.paths, "qualified", lambda spark, path: f"remote:{path}"
        )
    ids = [(-1) ** i * i**9 for i in range(len(texts))]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "score", "word", "count", "cost"
    )
    scores = {
        row.doc_id: row.score
        for row in LanguageModel(spark, model_dir).score(docs).collect()
    }
    assert scores == pytest.approx(
        dict(zip(ids, brute_force_scores(train_texts, texts)))
    )


def test_out_of_lexicon_words_keep_exact_counts(spark):
    model = LanguageModel.fit(documents(spark, ["a a a b b c"]), lexicon_size=1)
    [row] = model.score(
        documents(spark, ["A b c d", "z", "no id"], [5, 5, None])
    ).collect()
    assert (row.doc_id, row.n_tokens, row.n_known) == (5, 5, 4)
    assert row.unigram_score == pytest.approx(
        sum(math.log10((count + 0.1) / 7.5) for count in (3, 2, 1, 0, 1))
    )


@pytest.mark.parametrize("lexicon_size, shard_tokens", [(0, 1 << 20), (3, 40)])
def test_out_of_lexicon_words_keep_distinct_ngrams(spark, lexicon_size, shard_tokens):
    train_texts = [
        f"before{n} of the after{n} last{n}"
        for n in range(60)
        for _ in range(1 + n % 3)
    ]
    texts = [
        f"before{n} of the after{n} last{n + offset}"
        for n in range(3)
        for offset in (0, 3)
    ] + ["new of the new"]
    model = LanguageModel.fit(
        documents(spark, train_texts),
        lexicon_size=lexicon_size,
        shard_tokens=shard_tokens,
    )
    scores = [
        row.score
        for row in model.score(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    assert all(
        seen_score > unseen_score + 0.5
        for seen_score, unseen_score in zip(scores[::2], scores[1::2])
    )
    assert scores == pytest.approx(brute_force_scores(train_texts, texts))


def test_skewed_bigram_is_split_across_shards(spark, tmp_path):
    train_texts = [f"before{n} of the after{n}" for n in range(4000)]
    LanguageModel.fit(
        documents(spark, train_texts), str(tmp_path / "model"), shard_tokens=250
    )
    assert max(
        path.stat().st_size for path in tmp_path.glob("model/tries/*/*/part-*")
    ) < 8 * len(train_texts)


def test_model_without_rare_words_scores_unknown_words(spark):
    train_texts = ["a b a b"] * 2
    texts = ["a new b word", ""]
    scores_df = (
        LanguageModel.fit(documents(spark, train_texts), shard_tokens=2)
        .score(documents(spark, texts))
        .orderBy("doc_id")
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        brute_force_scores(train_texts, texts)
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["two words"])).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_query_matches_unigram_sql_and_model_outperforms_baseline(spark, tables):
    scores = queries.language_model_scores(spark, tables).toArrow()
    baseline = run_sql(
        resources.files(queries).joinpath("unigram_baseline.sql").read_text(), tables
    )
    assert_same_rows(scores.drop_columns("score"), baseline)
    totals = scores.to_pandas().groupby("held_out")[["score", "base_score"]].sum()
    assert (totals["score"] > totals["base_score"]).all()
