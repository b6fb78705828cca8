import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barflow.llm import queries, token_cache
from barflow.llm.byte_bpe import ByteBpe, Codec, PairMerger, read_ranks
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    read_frame,
    values,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text("'  \n\t\xa0\x1cstrevmldS1²!é漢😀", max_size=14)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


def ids_of(codec: Codec, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts)).field("ids").to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.text("ab", min_size=129, max_size=200),
        min_size=1,
        max_size=30,
    )
)
def test_encoding_matches_tiktoken(codec, library, texts):
    assert ids_of(codec, texts) == library.encode_ordinary_batch(texts, num_threads=1)


def test_cache_eviction_preserves_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(token_cache, "GENERATION_BYTES", 300)
    for text in ("one two three", "two three four", "five", "one five four"):
        assert ids_of(codec, [text]) == [library.encode_ordinary(text)]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        PairMerger({b"a": 0})


def test_edge_cases_round_trip_with_correct_token_offsets(spark, ranks, library):
    bpe = ByteBpe(spark, ranks)
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "ids", "offsets")
    rows = (
        docs.select(bpe.encode().alias("tokens"))
        .select("tokens.*", bpe.decode("tokens.ids"))
        .collect()
    )
    for text, (ids, offsets, decoded) in zip(EDGE_CASE_TEXTS, rows, strict=True):
        ids, offsets = (
            np.frombuffer(ids, "<u4").tolist(),
            np.frombuffer(offsets, "<u4").tolist(),
        )
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
        assert [
            decoded[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ] == library.decode_tokens_bytes(ids)
    assert values(documents(spark, []), bpe.encode()) == []
    assert values(
        spark.range(2), bpe.decode(F.when(F.col("id") == 1, F.lit(b"\xff" * 4)))
    ) == [b"", b""]


def test_round_trip_query_matches_tiktoken(spark, tables, library):
    expected = []
    for doc in read_frame(tables, "documents").itertuples():
        ids = np.array(library.encode_ordinary(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, tables).collect()) == sorted(expected)
