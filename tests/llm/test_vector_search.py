import math

import numpy as np
import pytest

from barflow.llm import queries, vector_search
from barflow.llm.vector_search import ApproximationFile, build_index, search
from barflow.queries.plain_sql import sql_for
from tests.compare import assert_same_rows
from tests.llm.made_up import run_sql, with_clashing_columns


def make_vectors_df(spark, rows: list[tuple], element_type: str = "double"):
    return spark.createDataFrame(
        rows, f"vec_id int, embedding array<{element_type}>"
    ).coalesce(2)


@pytest.mark.parametrize("bits", [1, 6, 8])
def test_block_search_returns_exact_top_k_and_finer_quantization_limits_reads(bits):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24))
    query_vectors = rng.normal(size=(30, 24))
    results = ApproximationFile.of(np.arange(4000), vectors, bits).search(
        np.arange(30), query_vectors, k=5, skip_own=False
    )
    assert (
        results["vec_id"].to_pylist()
        == np.argsort(-query_vectors @ vectors.T)[:, :5].ravel().tolist()
    )
    assert bits == 1 or np.mean(results["reads"]) < 40


def test_multi_block_search_with_ties_and_skew_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 100)
    matrix = np.random.default_rng(1).integers(-2, 3, (150, 4))
    matrix[::3] = 2
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())), "int")
    expected = []
    for query_id in range(60):
        top_k = sorted(
            (-int(matrix[query_id] @ matrix[vec_id]), vec_id)
            for vec_id in range(150)
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            search(
                build_index(vectors, 2), vectors.filter("vec_id < 60"), 4, skip_own=True
            ).collect()
        )
        == expected
    )


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 9.0]),
        (8, [math.inf, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        *invalid_rows,
    ]
    vectors = with_clashing_columns(make_vectors_df(spark, rows), "block", "score")
    empty_df = make_vectors_df(spark, [])
    index = build_index(vectors)
    results = search(index, vectors.filter("vec_id IN (1, 5, 6, 7, 8)"), k=9)
    assert sorted(results.collect()) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 0.0),
        (1, 4, 4, -1.0),
    ]
    assert (
        search(index, empty_df, k=3).collect()
        == search(build_index(empty_df), vectors, k=3).collect()
        == []
    )


def test_large_integer_scores_are_exact_or_saturate_on_overflow():
    vectors = np.array(
        [[2**62, 0], [2**63 - 1, 0], [2**58, 1], [2**58, 2], [-(2**63), 0]]
    )
    results = ApproximationFile.of(np.arange(5), vectors, 6).search(
        np.array([9]), np.array([[4, 1]]), 5, False
    )
    assert results["vec_id"].to_pylist() == [0, 1, 3, 2, 4]
    assert results["score"].to_pylist() == [
        2**63 - 1,
        2**63 - 1,
        2**60 + 2,
        2**60 + 1,
        -(2**63),
    ]


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.nearest_embeddings(spark, tables),
        run_sql(sql_for(queries.nearest_embeddings), tables),
    )
