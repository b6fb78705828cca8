import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import documents as shared
from barflow.llm import near_duplicates, queries
from barflow.llm.components import connected_components
from barflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from barflow.llm.probminhash import signatures, similarities, weighted_shingles
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_frame,
    with_clashing_columns,
)


def shingle_weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in pair_counts.items()
        )
        for (xi, yi), count_i in pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }:
        low, high = sorted((clusters[left_id], clusters[right_id]))
        if (
            low != high
            and probability_jaccard(weights[left_id], weights[right_id]) >= 0.8 - 1e-9
        ):
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    rng = random.Random(0)
    base = generate_prose(rng, 80)
    phrase = generate_prose(rng, 9) + " "
    texts = [
        phrase + base,
        base,
        phrase * 40 + base,
        mutate_text(rng, base, 4),
        phrase * 3,
        generate_prose(rng, 5_000),
        "",
    ]
    shingles, sizes = weighted_shingles(pa.array(texts), 5)
    exact = similarities(shingles[: sizes[0]], shingles, sizes)
    assert exact == pytest.approx(
        [
            probability_jaccard(shingle_weights(texts[0]), shingle_weights(text))
            for text in texts
        ],
        1e-3,
    )
    registers = signatures(shingles, sizes, 4096)
    assert (registers == registers[0]).mean(axis=1) == pytest.approx(exact, abs=0.03)
    assert np.array_equal(
        signatures(shingles[: sizes[0]], sizes[:1], 4096)[0], registers[0]
    )


def test_long_chain_forms_one_connected_component(spark):
    edges = spark.range(60).where("id != 39").selectExpr("id AS one", "id + 1 AS other")
    members = (
        connected_components(edges)
        .toPandas()
        .groupby("component")["node"]
        .apply(sorted)
    )
    assert sorted(members) == [list(range(40)), list(range(40, 61))]


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(
            near_duplicates, "BLOCK_LOAD", 8 * near_duplicates.NODE_LOAD
        )
        monkeypatch.setattr(shared, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(2)
    base = generate_prose(rng, 100)
    passage = generate_prose(rng, 70)
    chain = [generate_prose(rng, 100)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    borderline = [mutate_text(rng, base, rng.randint(1, 3)) for _ in range(60)]
    overlapping = [
        f"{passage} {generate_prose(rng, rng.randint(5, 30))}" for _ in range(40)
    ]
    texts = [
        *chain,
        *borderline,
        *overlapping,
        *[chain[0].upper()] * 20,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < len(set(texts)) - 30
    assert dict(cluster_near_duplicates(documents(spark, texts)).collect()) == expected


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    texts = ["a b", "A\tb", None, "", "same row", "same row", "z", "no id"]
    ids = [4, 2, 7, 9, 5, 5, 5, None]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "class_id", "node", "row", "place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.collect()) == [
        (*row, *["clash"] * 4) for row in [(2, "A\tb"), (5, "same row"), (7, None)]
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    texts = read_frame(tables, "documents").set_index("doc_id")["text"].to_dict()
    assert dict(
        queries.near_duplicate_classes(spark, tables).collect()
    ) == brute_force_clusters(texts)
