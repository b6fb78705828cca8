"""A distributed trigram language model, stored as a sharded Elias-Fano trie.

No task holds the whole model. Each shard has everything needed to predict the next word for a subset of contexts, so
scoring routes each trigram to one shard and sums the results. A very frequent word (a hot key) is split across several
shards; after such a word, the trigram, its bigram and its context are each routed to their own shard.
"""

import json
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.hints import get_shuffle_partitions
from barflow.common.scratch import new_scratch_path
from barflow.llm.documents import select_id_and_text, deduplicate_by_id, normalize_text
from barflow.llm.lexicon import BOUNDARY, SLICE_BYTES, Lexicon, count_tokens, tokenise
from barflow.llm.ngram_trie import (
    WILDCARD_ID,
    COST_UNIT,
    Smoothing,
    Trie,
    bigrams_of,
    serialize_trie,
    contexts_of,
    distinct,
    unstack_ngrams,
    is_wide,
    sum_by_ngram,
    stack_ngrams,
)
from barflow.llm.parcels import (
    PACKET_SCHEMA,
    apply_per_address,
    shuffle_by_address,
    encode_packets,
    merge_ngram_counts,
    decode_packets,
)
from barflow.llm.ragged import find_sorted, find_runs
from barflow.llm.tasks import (
    SharedBroadcast,
    split_batches,
    shuffle_files_released,
    partial_sum_by_keys,
)
from barflow.llm.words import splitmix64_mix
from barflow.sources import paths


class LanguageModel:
    """A trigram model loaded from a directory written by `fit`."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark, self._folder = spark, model_dir
        self._counts = spark.read.schema("word bigint, count bigint").parquet(
            f"{model_dir}/counts"
        )
        layout = json.loads(paths.read_marker(spark, f"{model_dir}/layout.json"))
        self._lexicon = SharedBroadcast(spark, Lexicon.of(self._counts, **layout))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        model_dir: str | None = None,
        smoothing: Smoothing = Smoothing(),
        lexicon_size: int = 1 << 20,
        shard_tokens: int = 1 << 20,
    ) -> "LanguageModel":
        """Count all words and trigrams in `text` and write the model to a new `model_dir` (default: a scratch path).

        Nothing is pruned, and every word keeps its own id in n-grams. The counts of the `lexicon_size` most frequent
        words are broadcast and the rest are joined. `shard_tokens` sets the shard size. Neither setting affects scores.
        """
        spark = docs.sparkSession
        texts = docs.select(normalize_text().alias("text"))
        model_dir = model_dir or new_scratch_path(spark, "language-model")
        with shuffle_files_released(spark):
            count_tokens(texts).write.parquet(f"{model_dir}/counts")
            layout = {"size": lexicon_size, "shard_tokens": shard_tokens}
            paths.write_marker(spark, f"{model_dir}/layout.json", json.dumps(layout))
            model = cls(spark, model_dir)
            # The text format writes a serialized trie's bytes unchanged, so the file can be memory-mapped.
            tries = model._build(texts, smoothing).withColumn(
                "image", F.col("image").cast("string")
            )
            tries.write.partitionBy("shard", "tokens").text(
                f"{model_dir}/tries", compression="none"
            )
        return model

    @property
    def train_tokens(self) -> int:
        return self._lexicon.value.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known (tokens seen in training) and two log10 probabilities per document.

        `score` uses the trigram model and `unigram_score` uses word frequencies with add-0.1 smoothing. End-of-text
        counts as a token, so a null or empty text has one. Rows with a null id are dropped, and duplicate ids are
        deduplicated, keeping the text that sorts first. A model trained on no texts scores everything 0.
        """
        docs = select_id_and_text(deduplicate_by_id(docs))
        partial_scores = self._word_scores(docs)
        if self.train_tokens:
            partial_scores = partial_scores.unionByName(
                self._ngram_costs(docs), allowMissingColumns=True
            )
        sums = [
            F.sum(name).alias(name) for name in ("n_tokens", "n_known", "unigram_score")
        ]
        return partial_scores.groupBy("doc_id").agg(
            *sums, (COST_UNIT * -F.sum("cost")).alias("score")
        )

    def _build(self, texts: DataFrame, smoothing: Smoothing) -> DataFrame:
        """Build one serialized trie per shard.

        Trigrams are shuffled once, to their shard. Two small shuffles fetch what a shard cannot count locally: the
        counts of the rare words it predicts and, for a slice of a very frequent word, the totals of its root, bigrams
        and contexts across all slices. Each total is aggregated at one address and returned to the requesting shards,
        so no task holds all successors of a context or all predecessors of a bigram.
        """
        lexicon_bc, no_requester = self._lexicon, -1

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SLICE_BYTES):
                trigrams, inverse = distinct(
                    lexicon_bc.value.trigrams(batch["text"])[0]
                )
                yield encode_packets(
                    lexicon_bc.value.shards(trigrams), trigrams, np.bincount(inverse)
                )

        def encode_word_packets(
            words: np.ndarray, requesters: np.ndarray | int, counts: np.ndarray | int
        ) -> pa.RecordBatch:
            values = (
                np.full_like(words, value) for value in (requesters, counts, counts > 0)
            )
            return encode_packets(
                lexicon_bc.value.rare_shards(words),
                stack_ngrams(WILDCARD_ID, WILDCARD_ID, words),
                *values,
            )

        def emit_rare_word_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in partial_sum_by_keys(
                (pa.table(batch) for batch in batches), ["word"]
            ):
                ids = lexicon_bc.value.ids_of(batch["word"].to_numpy())
                yield encode_word_packets(
                    ids[is_wide(ids)],
                    no_requester,
                    batch["count"].to_numpy()[is_wide(ids)],
                )

        def emit_requests(
            shard: int, payloads: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            if shard < lexicon_bc.value.split_shards:
                trigrams, (counts,) = merge_ngram_counts(decode_packets(payloads))
                for agg_fn in (bigrams_of, contexts_of):
                    ngrams, sums = agg_fn(trigrams, counts)
                    owner_shards = lexicon_bc.value.shards(ngrams)
                    words = unstack_ngrams(ngrams)[2]
                    yield encode_packets(
                        owner_shards, ngrams, np.full_like(owner_shards, shard), *sums
                    )
                    yield encode_word_packets(
                        words[is_wide(words)], owner_shards[is_wide(words)], 0
                    )
                predicted_ids = [unstack_ngrams(trigrams)[2]]
            else:
                predicted_ids = (
                    unstack_ngrams(trigrams)[2]
                    for trigrams, _ in decode_packets(payloads)
                )
            words = np.unique(
                np.concatenate([ids[is_wide(ids)] for ids in predicted_ids])
            )
            yield encode_word_packets(words, shard, 0)

        def handle_requests(
            shard: int, payloads: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            lexicon, (requested, values) = lexicon_bc.value, map(
                np.hstack, zip(*decode_packets(payloads))
            )
            (ngrams, sums), inverse = sum_by_ngram(requested, values[1:])
            requesters = values[0]
            is_slice = shard < lexicon.split_shards
            needs_reply = requesters != (shard if is_slice else no_requester)
            yield encode_packets(
                requesters[needs_reply],
                requested.compress(needs_reply, axis=1),
                *sums.take(inverse[needs_reply], axis=1),
            )
            if is_slice:
                yield encode_packets(np.full_like(sums[0], shard), ngrams, *sums)
                earlier, previous, _ = unstack_ngrams(ngrams)
                slices = lexicon.first_shards[previous[0]] + np.arange(
                    int(lexicon.slices[previous[0]])
                )
                continuation_counts = sums[1][earlier == WILDCARD_ID]
                root, *partial_sums = (
                    np.full_like(slices, value)
                    for value in (
                        previous[0],
                        continuation_counts.sum(),
                        len(continuation_counts),
                    )
                )
                yield encode_packets(
                    slices, stack_ngrams(WILDCARD_ID, root, WILDCARD_ID), *partial_sums
                )

        def build_trie(
            key: tuple[pa.Scalar, ...], shard_packets: pa.Table, responses: pa.Table
        ) -> pa.Table:
            lexicon, shard = lexicon_bc.value, key[0].as_py()
            trigrams, (counts,) = merge_ngram_counts(
                decode_packets(shard_packets["payload"].to_pylist())
            )
            ngrams, sums = merge_ngram_counts(
                decode_packets(responses["payload"].drop_null().to_pylist()),
                number_rows=2,
            )
            is_word = unstack_ngrams(ngrams)[1] == WILDCARD_ID
            global_sums = None
            num_lookups = counts.sum()
            # A word's count is returned once per request, so divide by the second value, the number of requests.
            rare_unigrams = unstack_ngrams(ngrams)[2][is_word], lexicon.chances(
                sums[0][is_word] // sums[1][is_word]
            )
            if shard < lexicon.split_shards:
                global_sums = ngrams, sums = ngrams.compress(
                    ~is_word, axis=1
                ), sums.compress(~is_word, axis=1)
                num_lookups += sums[0][
                    (lexicon.shards(ngrams) == shard)
                    & ((ngrams == WILDCARD_ID).sum(axis=0) == 1)
                ].sum()
            serialized = serialize_trie(
                trigrams,
                counts,
                lexicon.unigrams,
                smoothing,
                rare_unigrams,
                global_sums,
            )
            return pa.table(
                {"shard": [shard], "tokens": [num_lookups], "image": [serialized]}
            )

        trigram_counts = shuffle_by_address(
            texts.mapInArrow(count_trigrams, PACKET_SCHEMA)
        )
        requests = apply_per_address(
            trigram_counts, emit_requests, PACKET_SCHEMA
        ).union(self._counts.dropna().mapInArrow(emit_rare_word_counts, PACKET_SCHEMA))
        # Shards without trigrams need a trie too, because unseen text may be routed to them.
        all_shards = self._spark.range(lexicon_bc.value.shard_count).select(
            "id", F.lit(None).cast("binary")
        )
        responses = shuffle_by_address(
            apply_per_address(
                shuffle_by_address(requests), handle_requests, PACKET_SCHEMA
            ).union(all_shards)
        )
        by_shard = trigram_counts.groupBy("address").cogroup(
            responses.groupBy("address")
        )
        return by_shard.applyInArrow(
            build_trie, "shard bigint, tokens bigint, image binary"
        )

    def _word_scores(self, docs: DataFrame) -> DataFrame:
        """Return partial unigram scores per document: one row for all frequent words, one joined row per rare word."""
        lexicon_bc = self._lexicon

        def split_by_frequency(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = lexicon_bc.value
            log_probs = np.log10(lexicon_bc.value.unigrams)
            for batch in split_batches(batches, SLICE_BYTES):
                words, hashes = tokenise(batch["text"])
                ids = lexicon.ids_of(hashes)[words.codes]
                doc_ids = batch["doc_id"].to_numpy()
                rare_mask = is_wide(ids)
                occurrences = 1 + np.bincount(
                    words.rows[~rare_mask], minlength=len(batch)
                )
                frequent_scores = log_probs[BOUNDARY] + np.bincount(
                    words.rows[~rare_mask], log_probs[ids[~rare_mask]], len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "word": doc_ids,
                        "times": occurrences,
                        "settled": frequent_scores,
                    }
                )
                pairs, occurrences = np.unique_counts(
                    words.rows[rare_mask] << 32 | words.codes[rare_mask]
                )
                columns = {
                    "doc_id": doc_ids[pairs >> 32],
                    "word": hashes[pairs & 0xFFFFFFFF],
                    "times": occurrences,
                }
                yield pa.record_batch(
                    columns | {"settled": pa.nulls(len(pairs), pa.float64())}
                )

        # Rows that are already scored need no count. They use doc_id as a dummy join key only to avoid skew.
        word_rows = docs.mapInArrow(
            split_by_frequency,
            "doc_id bigint, word bigint, times bigint, settled double",
        )
        is_rare = F.col("settled").isNull()
        occurrences = F.col("times")
        log_prob = F.log10(lexicon_bc.value.chances(F.coalesce("count", F.lit(0))))
        is_known = F.when(is_rare, F.col("count").isNotNull()).otherwise(
            self.train_tokens > 0
        )
        # The shards omit a rare word's unigram cost, so add it here with the same quantisation.
        cost_code = F.least(F.rint(F.sqrt(-log_prob / COST_UNIT)), F.lit(255)).cast(
            "bigint"
        )
        return word_rows.join(self._counts, "word", "left").select(
            "doc_id",
            occurrences.alias("n_tokens"),
            (occurrences * is_known.cast("int")).alias("n_known"),
            F.coalesce("settled", occurrences * log_prob).alias("unigram_score"),
            F.when(is_rare, occurrences * cost_code * cost_code)
            .otherwise(0)
            .alias("cost"),
        )

    def _ngram_costs(self, docs: DataFrame) -> DataFrame:
        """Sum each document's n-gram costs across shards. Hot shards are replicated and salted to reduce skew."""
        lexicon_bc = self._lexicon
        spark = self._spark
        tries_dir = f"{self._folder}/tries"
        tries = spark.read.format("binaryFile").load(tries_dir)
        num_partitions = get_shuffle_partitions(spark)
        tries = tries.select(
            F.col("shard").cast("bigint"), "tokens", "_metadata.file_path", "content"
        )
        tries = tries.withColumn(
            "lanes",
            F.ceil(F.greatest("tokens", F.lit(1)) / self.train_tokens * num_partitions),
        )
        hot_shards = (
            tries.filter(F.col("lanes") > 1)
            .select("shard", "lanes")
            .toArrow()
            .sort_by("shard")
        )
        hot_shard_ids = hot_shards["shard"].to_numpy()
        replica_counts = np.append(hot_shards["lanes"].to_numpy(), 1).view(np.uint64)
        # On a mounted filesystem, tasks memory-map the files directly. Otherwise, Spark shuffles the contents to them.
        is_mounted = bool(paths.mounted_path(spark, tries_dir))
        stride = lexicon_bc.value.shard_count

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SLICE_BYTES):
                trigrams, rows = lexicon_bc.value.trigrams(batch["text"])
                is_split = (
                    lexicon_bc.value.shards(trigrams) < lexicon_bc.value.split_shards
                )
                earlier, previous, word = unstack_ngrams(
                    trigrams.compress(is_split, axis=1)
                )
                ngrams = np.hstack(
                    [
                        trigrams,
                        stack_ngrams(WILDCARD_ID, previous, word),
                        stack_ngrams(earlier, previous, WILDCARD_ID),
                    ]
                )
                doc_ids = batch["doc_id"].to_numpy()[
                    np.concatenate([rows, rows[is_split], rows[is_split]])
                ]
                shards = lexicon_bc.value.shards(ngrams)
                salt = (
                    splitmix64_mix(doc_ids.view(np.uint64))
                    % replica_counts[find_sorted(hot_shard_ids, shards)]
                )
                yield encode_packets(
                    salt.view(np.int64) * stride + shards, ngrams, doc_ids
                )

        def look_up_costs(
            address: int, payloads: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            trie = Trie(
                _memory_map(next(payloads))
                if is_mounted
                else np.frombuffer(next(payloads), np.uint8)
            )
            for ngrams, doc_ids in decode_packets(payloads):
                ngrams, inverse = distinct(ngrams)
                costs = trie.costs(
                    ngrams,
                    lexicon_bc.value.unigram_codes,
                    address % stride < lexicon_bc.value.split_shards,
                )
                (doc_ids,), (costs,) = sum_by_ngram(
                    doc_ids, costs.astype(np.int64)[None, inverse]
                )[0]
                buckets = splitmix64_mix(doc_ids.view(np.uint64)) % num_partitions
                yield encode_packets(
                    buckets.view(np.int64),
                    np.zeros((0, len(buckets)), np.int64),
                    doc_ids,
                    costs,
                )

        def sum_costs(
            bucket: int, payloads: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            (doc_ids,), (costs,) = merge_ngram_counts(
                (np.split(values, 2) for _, values in decode_packets(payloads)),
                id_rows=1,
            )
            yield pa.record_batch({"doc_id": doc_ids, "cost": costs})

        address = F.explode(
            F.sequence(F.col("shard"), F.col("lanes") * stride - 1, F.lit(stride))
        )
        source = F.col("file_path").cast("binary") if is_mounted else F.col("content")
        replicas = tries.select(
            address.alias("address"), source.alias("payload"), F.lit(0).alias("turn")
        )
        requests = docs.mapInArrow(emit_requests, PACKET_SCHEMA).withColumn(
            "turn", F.lit(1)
        )
        responses = apply_per_address(
            shuffle_by_address(replicas.union(requests), "turn"),
            look_up_costs,
            PACKET_SCHEMA,
        )
        return apply_per_address(
            shuffle_by_address(responses), sum_costs, "doc_id bigint, cost bigint"
        )


def _memory_map(uri: bytes) -> np.ndarray:
    return np.asarray(np.memmap(unquote(urlsplit(uri.decode()).path), np.uint8, "r"))
