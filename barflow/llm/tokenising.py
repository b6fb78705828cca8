"""Tokenise training examples using a vocabulary file from the `tokenizers` library."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.documents import normalize_text
from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from barflow.llm.tasks import SharedBroadcast, sliced_udf
from barflow.llm.token_cache import TOKEN_ID_DTYPE, TokenCache
from barflow.llm.words import split_words

CLOSING_PUNCTUATION = ".,;:!?"
PROBE_TEXT = " One TWO,  three?!\n4\tfive;\r\nit's\x0b6\x0c. Déjà: end. "
WORDS_PER_CALL = 64


class Tokeniser:
    """Builds the input examples for `packing.pack`. Special-token strings in a text are encoded as ordinary text."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._encoder = SharedBroadcast(
            spark, Encoder(Path(path).read_text(encoding="utf-8"))
        )
        self._end = F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())

    def ids(self, text: Column | str) -> Column:
        """Encode text as a binary column of little-endian uint32 token ids. Null or empty text gives an empty value."""
        encoder = self._encoder
        return sliced_udf(lambda texts: encoder.value.encode(texts), "binary")(
            normalize_text(text)
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Tokenise each text and append the end-of-sequence (EOS) id. All tokens contribute to the loss."""
        return docs.select(
            "doc_id",
            F.concat(self.ids("text"), self._end).alias("ids"),
            F.lit(0).alias("loss_from"),
        )

    def instructions(self, pairs: DataFrame) -> DataFrame:
        """Tokenise each `prompt` followed by its `response` and the EOS id. Prompt tokens are masked from the loss."""
        with_prompt_ids = pairs.select(
            "doc_id", self.ids("prompt").alias("prompt"), "response"
        )
        prompt_length = (F.length("prompt") / TOKEN_ID_DTYPE.itemsize).cast("int")
        ids = F.concat("prompt", self.ids("response"), self._end)
        return with_prompt_ids.select(
            "doc_id", ids.alias("ids"), prompt_length.alias("loss_from")
        )


class Encoder:
    """Encodes a slice of texts within a task.

    If the vocabulary has an end-of-word suffix and ignores case and whitespace, a word's encoding is independent of its
    context. Each distinct word is then encoded once and cached, which is many times faster and gives the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache = TokenCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._word_by_word(texts)
            if self._is_wordwise
            else to_binary_array(*self._encode(texts.to_pylist()))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _is_wordwise(self) -> bool:
        return self._ends_word.any() and self._word_by_word(
            pa.array([PROBE_TEXT])
        ).equals(to_binary_array(*self._encode([PROBE_TEXT])))

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts), ascii_space_only=True)
        data, offsets = get_bytes_and_offsets(words.distinct)
        # Split trailing punctuation after a letter into its own piece, so that "word" and "word," share a cache entry.
        split_offsets = (
            offsets[:-1]
            + pc.binary_length(
                pc.ascii_rtrim(words.distinct, CLOSING_PUNCTUATION)
            ).to_numpy()
        )
        piece_offsets = np.repeat(offsets, 2)[1:]
        np.copyto(
            piece_offsets[1::2],
            split_offsets,
            where=(data[split_offsets - 1] >= ord("a"))
            & (data[split_offsets - 1] <= ord("z")),
        )
        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        ids, piece_offsets = self._cache.ids(
            pieces.dictionary, pieces.indices.to_numpy()
        )
        data, offsets = get_bytes_and_offsets(
            to_binary_array(ids, piece_offsets[::2]).take(words.codes)
        )
        return to_binary_array(data, offsets[lengths_to_offsets(words.lengths)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, batching alphabetic words and splitting their ids at end-of-word tokens.

        Batching amortises the per-call overhead, which costs as much as encoding a word.
        """
        is_alpha = pc.utf8_is_alpha(pieces).to_numpy(zero_copy_only=False)
        words = pieces.filter(is_alpha)
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_CALL), len(words)], words
        )
        ids, _ = self._encode(pc.binary_join(batches, " ").to_pylist())
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        if len(offsets) != len(words) + 1:
            ids, offsets = self._encode(words.to_pylist())
        non_alpha_ids = to_binary_array(
            *self._encode(pieces.filter(~is_alpha).to_pylist())
        )
        indices = (
            np.where(is_alpha, np.cumsum(is_alpha), len(words) + np.cumsum(~is_alpha))
            - 1
        )
        return pa.concat_arrays([to_binary_array(ids, offsets), non_alpha_ids]).take(
            indices
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(np.fromiter(map(len, id_lists), int))
