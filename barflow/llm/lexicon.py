"""Language model vocabulary: token counts, token ids and the mapping from contexts to trie shards."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frequent import most_frequent
from barflow.llm.ngram_trie import (
    WILDCARD_ID,
    unstack_ngrams,
    is_wide,
    stack_ngrams,
    quantise,
)
from barflow.llm.ragged import find_sorted, lengths_to_offsets, parent_indices
from barflow.llm.tasks import split_batches, partial_sum_by_keys
from barflow.llm.words import Words, hash_strings, splitmix64_mix, split_words

BOUNDARY, FIRST_WORD = range(
    2
)  # token ids; each text is padded with two boundary tokens before and one after
PSEUDO_COUNT = 0.1
SLICE_BYTES = 4 << 20


def tokenise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lowercase A to Z and split on ASCII whitespace. Return the words and a 64-bit hash of each distinct word."""
    words = split_words(pc.ascii_lower(texts), ascii_space_only=True)
    hashes = hash_strings(words.distinct).view(np.int64)
    return words, np.where(is_wide(hashes), hashes, ~hashes)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the exact `count` of every `word`. The row with a null word counts end-of-text tokens."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words, hashes = tokenise(batch["text"])
        word = pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])
        return pa.table(
            {"word": word, "count": np.append(np.bincount(words.codes), len(batch))}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_keys(
            map(count_batch, split_batches(batches, SLICE_BYTES)), ["word"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The bounded subset of token counts that is broadcast to every task.

    Frequent words get narrow ids in descending order of count. Any other word uses its hash as its id, and its count
    stays in the counts table. This gives every word its own id, regardless of vocabulary size.
    """

    hashes: np.ndarray  # sorted
    ids: np.ndarray  # aligned with `hashes`
    counts: np.ndarray  # indexed by narrow id
    rare_words: int
    rare_tokens: int
    shard_tokens: int

    @classmethod
    def of(cls, counts: DataFrame, size: int, shard_tokens: int) -> "Lexicon":
        if not 0 <= size <= WILDCARD_ID - FIRST_WORD:
            raise ValueError(
                f"At most {WILDCARD_ID - FIRST_WORD} words can have a narrow id."
            )
        words = counts.filter(F.col("word").isNotNull() & (F.col("count") > 1))
        top_words = most_frequent(
            words, "word", "count", size, group=F.lit("all")
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        hashes = top_words["word"].to_numpy()
        word_counts = top_words["count"].to_numpy()
        boundary_count = F.sum(F.when(F.col("word").isNull(), F.col("count")))
        num_tokens, num_texts, vocab_size = (
            total or 0
            for total in counts.agg(
                F.sum("count"), boundary_count, F.count("word")
            ).first()
        )
        order = np.argsort(hashes)
        ids = (order + FIRST_WORD).astype(np.int32)
        rare_tokens = num_tokens - num_texts - int(word_counts.sum())
        return cls(
            hashes[order],
            ids,
            np.append(num_texts, word_counts),
            vocab_size - len(hashes),
            rare_tokens,
            shard_tokens,
        )

    @cached_property
    def tokens(self) -> int:
        return int(self.counts.sum()) + self.rare_tokens

    @cached_property
    def mass(self) -> float:
        """Smoothing denominator: the total count plus a pseudo-count for each distinct token and the unknown word."""
        return self.tokens + PSEUDO_COUNT * (
            len(self.hashes) + self.rare_words + bool(self.tokens) + 1
        )

    @cached_property
    def unigrams(self) -> np.ndarray:
        return self.chances(self.counts)

    @cached_property
    def unigram_codes(self) -> np.ndarray:
        return quantise(self.unigrams)

    def chances(self, counts: np.ndarray | Column) -> np.ndarray | Column:
        return (counts + PSEUDO_COUNT) / self.mass

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        order, ids = np.argsort(hashes), hashes.copy()
        positions = find_sorted(self.hashes, hashes[order])
        ids[order[positions >= 0]] = self.ids[positions[positions >= 0]]
        return ids

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each token and the row index of its text."""
        words, hashes = tokenise(texts)
        ids = np.insert(
            self.ids_of(hashes)[words.codes],
            lengths_to_offsets(words.lengths)[1:],
            BOUNDARY,
        )
        previous = np.roll(ids, 1)
        earlier = np.where(previous == BOUNDARY, BOUNDARY, np.roll(ids, 2))
        return stack_ngrams(earlier, previous, ids), parent_indices(words.lengths + 1)

    @cached_property
    def slices(self) -> np.ndarray:
        """Number of shards holding the contexts that end in each word, indexed by narrow id."""
        return np.maximum(-(-self.counts // self.shard_tokens), 1).astype(np.uint32)

    @cached_property
    def split_shards(self) -> int:
        """Number of leading shards that hold slices of split words. The next ones hold ranges of unsplit narrow ids."""
        return int(self.slices[self.slices > 1].sum())

    @cached_property
    def first_shards(self) -> np.ndarray:
        is_split = self.slices > 1
        unsplit_shards = (
            self.split_shards
            + lengths_to_offsets(self.counts * ~is_split)[:-1] // self.shard_tokens
        )
        return np.where(
            is_split, lengths_to_offsets(self.slices * is_split)[:-1], unsplit_shards
        ).astype(np.int32)

    @cached_property
    def first_rare_shard(self) -> int:
        return int((self.first_shards + self.slices).max())

    @cached_property
    def shard_count(self) -> int:
        return self.first_rare_shard + self.rare_tokens // self.shard_tokens + 1

    def rare_shards(self, ids: np.ndarray) -> np.ndarray:
        """Hash-partition words with wide ids across the trailing shards."""
        return self.first_rare_shard + ids % (self.shard_count - self.first_rare_shard)

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard, keyed by its previous word. Split words are salted by a hash of the other two."""
        earlier, previous, word = unstack_ngrams(ngrams)
        is_rare = is_wide(previous)
        shards = self.first_shards[np.where(is_rare, 0, previous)].astype(np.int64)
        shards[is_rare] = self.rare_shards(previous[is_rare])
        split_idx = np.flatnonzero(shards < self.split_shards)
        salts = splitmix64_mix(
            splitmix64_mix(earlier[split_idx].view(np.uint64))
            + word[split_idx].view(np.uint64)
        )
        shards[split_idx] += (salts % self.slices[previous[split_idx]]).view(np.int64)
        return shards
