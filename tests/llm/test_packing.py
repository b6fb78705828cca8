import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import packing, queries, token_cache
from barflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_bins,
    pack,
    pack_documents,
)
from barflow.llm.tokenising import Encoder
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_frame,
    with_clashing_columns,
)


def as_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def library_encoder(name: str):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return (
        tokenizer,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def encode():
    return library_encoder("word_bpe_49k.json")[1]


def assert_valid_sequences(segments, limits: SequenceLimits) -> None:
    sequences = segments.sort_values("offset").groupby("sequence_id")
    assert (
        sequences["length"].cumsum() - segments["length"] - segments["offset"] == 0
    ).all()
    assert sequences["length"].sum().max() <= limits.tokens
    assert sequences.size().max() <= limits.segments
    assert sequences["loss_tokens"].sum().max() <= limits.loss_tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    tokenizer, reference_encode = library_encoder(name)
    encoder = Encoder(tokenizer.to_str())

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.text("'.,!  \n\xa0stZre1é漢İΣ́क़", max_size=14) | st.text(), max_size=30
        )
    )
    def assert_ids_match(texts):
        texts = [*texts, "<|endoftext|>"]
        assert list(map(as_ids, encoder.encode(pa.array(texts)).to_pylist())) == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_words_that_fit_in_cache_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_cache, "GENERATION_BYTES", 100_000)
    (tokenizer, reference_encode), rng = library_encoder(
        "word_bpe_49k.json"
    ), random.Random(0)
    texts = [
        " ".join("".join(rng.choices("etaoinsr", k=6)) for _ in range(100))
        for _ in range(22)
    ]
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        assert [
            as_ids(encoder.encode(pa.array([text]))[0].as_py()) for text in texts
        ] == list(map(reference_encode, texts))
        monkeypatch.setattr(
            encoder, "_encode", lambda _: pytest.fail("A word was encoded again.")
        )


@pytest.mark.parametrize("generation_bytes", [150, 1 << 20])
def test_cache_handles_hash_collisions(monkeypatch, generation_bytes):
    monkeypatch.setattr(token_cache, "GENERATION_BYTES", generation_bytes)
    monkeypatch.setattr(
        token_cache, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    tokenizer, reference_encode = library_encoder("word_bpe_49k.json")
    encoder = Encoder(tokenizer.to_str())
    for text in ("one two three", "two three four", "", "five", "one five four"):
        assert as_ids(encoder.encode(pa.array([text]))[0].as_py()) == reference_encode(
            text
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    long_prompts = [[60, 1, 10]] * 4
    long_responses = [[40, 1, 40]] * 4
    bins, offsets = fill_bins(
        np.array(long_prompts + long_responses), np.array([100, 8, 50])
    )
    assert bins.tolist() == [0, 1, 2, 3] * 2
    assert offsets.tolist() == [40] * 4 + [0] * 4


def test_instruction_packing_respects_limits_and_preserves_tokens(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 100)
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    prompts, responses = (
        [generate_prose(rng, rng.choice([0, 2, 5, 9, 60])) or None for _ in range(250)]
        for _ in range(2)
    )
    examples = queries.word_tokeniser(spark).instructions(
        documents(spark, prompts, prompt=prompts, response=responses)
    )
    segments = pack(examples, limits)
    segments_pdf = segments.toPandas()
    assert_valid_sequences(segments_pdf, limits)
    assert sorted(pack(examples.repartition(3), limits).collect()) == sorted(
        segments_pdf.itertuples(index=False)
    )

    tokens_by_doc = defaultdict(dict)
    targets_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(segments, limits, pad_id=7).collect():
        ids, unpadded_length = as_ids(sequence.ids), sum(
            segment.length for segment in sequence.segments
        )
        assert ids[unpadded_length:] == [7] * (limits.tokens - unpadded_length)
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            tokens_by_doc[doc_id][start] = ids[offset : offset + length]
            targets_by_doc[doc_id][start] = ids[
                offset + length - loss_tokens : offset + length
            ]
    for doc_id, (prompt, response) in enumerate(zip(prompts, responses)):
        all_ids, target_ids = (
            sum((ids for _, ids in sorted(by_doc[doc_id].items())), [])
            for by_doc in (tokens_by_doc, targets_by_doc)
        )
        assert (all_ids, target_ids) == (
            [*encode(prompt), *encode(response), 1],
            [*encode(response), 1],
        )
        assert (len(tokens_by_doc[doc_id]) == 1) == (
            len(all_ids) <= limits.tokens and len(target_ids) <= limits.loss_tokens
        )


def test_edge_case_documents_are_packed_exactly_once(spark, encode):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "x", "y", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 3, 3, None],
    )
    tokeniser = queries.word_tokeniser(spark)
    segments = pack_documents(
        with_clashing_columns(docs, "ids", "pool", "start"), tokeniser
    ).toPandas()
    assert_valid_sequences(segments, SequenceLimits())
    reassembled = segments.sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    assert list(map(as_ids, reassembled)) == [
        [*encode(text), 1] for text in EDGE_CASE_TEXTS
    ]
    assert pack_documents(documents(spark, []), tokeniser).collect() == []
    incomplete_examples = spark.createDataFrame(
        [(1, None, 0), (2, b"", 0), (3, bytes(8), None)], ["doc_id", "ids", "loss_from"]
    )
    assert [row[:4] for row in pack(incomplete_examples).collect()] == [(3, 0, 2, 2)]


def test_query_packs_every_token_once_with_little_padding(spark, tables, encode):
    segments = queries.packed_documents(spark, tables).toPandas()
    assert_valid_sequences(segments, SequenceLimits())
    assert segments["length"].sum() >= 0.99 * 2048 * segments["sequence_id"].nunique()
    expected = set()
    for doc in read_frame(tables, "documents").itertuples():
        ids = np.array([*encode(doc.text), 1], "<u4")
        chunks = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected |= {
            (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        }
    assert sorted(row[:5] for row in segments.itertuples(index=False)) == sorted(
        expected
    )
