"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into a single node. Nodes whose signatures match in a band share a bucket. Buckets
are verified in two passes, without ever materializing all candidate pairs:

1. Compare every member with its bucket's leader. This connects most of a duplicate cluster, regardless of its size.
2. If a bucket still spans multiple components, compare the members outside the largest component with all others, so
   that no edge is missed. Comparisons run in tiles of bounded size and skip pairs that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.llm.components import connected_components, representative_node, relabel
from barflow.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
)
from barflow.llm.probminhash import signatures, similarities, weighted_shingles
from barflow.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    binary_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_binary,
)
from barflow.llm.tasks import split_batches, shuffle_files_released, slices_by_size
from barflow.llm.words import GOLDEN_GAMMA, splitmix64_mix

BLOCK_LOAD, NODE_LOAD = (
    1 << 19,
    1024,
)  # target block size and per-node overhead, both measured in shingles
SHINGLE_BATCH_SIZE = 1 << 19
STANDARD_ERRORS = 4.5  # skip pairs whose estimated similarity is more than this many standard errors below threshold
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default banding misses 6 in 100,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's shingles, load, 128-bit shingle digest, LSH buckets and low byte of each register."""
        shingles, sizes = weighted_shingles(batch["text"], self.shingle_words)
        offsets = lengths_to_offsets(sizes)
        registers = signatures(shingles, sizes, self.registers)
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for band_values in np.split(registers, self.band_registers, axis=1):
            buckets = splitmix64_mix(buckets + band_values)
        hashes = [
            np.add.reduceat(splitmix64_mix(shingles + salt), offsets[:-1])
            for salt in (0, GOLDEN_GAMMA)
        ]
        columns = {
            "node": batch["doc_id"],
            "shingles": to_binary_array(shingles, offsets),
            "load": sizes + NODE_LOAD,
            "digest": matrix_to_binary(np.column_stack(hashes)),
            "buckets": pa.ListArray.from_arrays(
                self.bands * np.arange(len(offsets)), buckets.view(np.int64).ravel()
            ),
            "marks": matrix_to_binary(registers.astype(np.uint8)),
        }
        return pa.record_batch(columns)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes with its other nodes and return edges between the components of near duplicates."""
        tile = tile.sort_by([("probe", "descending"), ("node", "ascending")])
        initial_components = tile["component"].to_numpy()
        components = tile["component"].to_numpy().copy()
        sketches = binary_to_matrix(tile["marks"], np.uint8, self.registers)
        buckets = (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.bands)
        )
        prior_buckets = buckets[
            :, : tile["band"][0].as_py()
        ]  # compare a pair only in the first band where it collides
        data, offsets = get_bytes_and_offsets(tile["shingles"].combine_chunks())
        shingles = data.view(np.uint64)
        starts = offsets // 8
        sizes = np.diff(offsets) // 8
        std_err = np.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        edges = []
        for probe in range(tile["probe"].to_numpy().sum()):
            pending = (
                probe + 1 + np.flatnonzero(components[probe + 1 :] != components[probe])
            )
            pending = pending[
                ~(prior_buckets[pending] == prior_buckets[probe]).any(axis=1)
            ]
            estimates = (sketches[pending] == sketches[probe]).sum(
                axis=1, dtype=np.uint16
            ) / self.registers
            pending = pending[np.argsort(-estimates)][
                : np.sum(estimates >= self.threshold - STANDARD_ERRORS * std_err)
            ]
            # A single match may connect all remaining candidates, so verify the most likely one on its own first.
            probe_shingles = shingles[starts[probe] : starts[probe + 1]]
            batch_size = 0
            while len(pending):
                batch = pending[
                    next(
                        slices_by_size(sizes[pending] + len(probe_shingles), batch_size)
                    )
                ]
                exact = similarities(
                    probe_shingles,
                    shingles[concat_ranges(starts[batch], sizes[batch])],
                    sizes[batch],
                )
                for duplicate in batch[exact >= self.threshold - ROUNDING_TOLERANCE]:
                    if components[duplicate] != components[probe]:
                        components[components == components[duplicate]] = components[
                            probe
                        ]
                        edges.append(
                            (initial_components[probe], initial_components[duplicate])
                        )
                pending = pending[len(batch) :]
                batch_size = SHINGLE_BATCH_SIZE
                pending = pending[components[pending] != components[probe]]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: doc_id and `class_id`, the minimum id in its transitive near-duplicate cluster.

    Two texts are linked if the probability Jaccard similarity of their weighted shingles meets the threshold. Case
    and whitespace are normalised. A text shorter than a shingle only matches texts with the same words, so all texts
    without words, including nulls, form one cluster. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the minimum text.
    """
    with shuffle_files_released(docs.sparkSession):
        return _compute_clusters(select_id_and_text(deduplicate_by_id(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster (see `cluster_near_duplicates`), preserving all columns."""
    with shuffle_files_released(docs.sparkSession):
        docs = deduplicate_by_id(docs)
        duplicates = _compute_clusters(select_id_and_text(docs), config).filter(
            F.col("doc_id") != F.col("class_id")
        )
        duplicates = broadcast_if_small(materialize(duplicates.select("doc_id")))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = _compute_sketches(
        docs,
        config,
        node="bigint",
        digest="binary",
        load="bigint",
        buckets="array<bigint>",
    )
    nodes = materialize(
        sketches.groupBy("digest", "load", "buckets").agg(F.min("node").alias("node"))
    )
    members = _bucket_members(nodes)
    # Shingles are as large as the texts, so recompute them only for the nodes that need verification.
    candidate_ids = broadcast_if_small(
        materialize(members.select(F.col("node").alias("doc_id")).distinct())
    )
    column_types = {
        "node": "bigint",
        "shingles": "binary",
        "marks": "binary",
        "buckets": "array<bigint>",
    }
    candidate_sketches = _compute_sketches(
        docs.join(candidate_ids, "doc_id", "semi"), config, **column_types
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(candidate_sketches, "node").groupBy("tile")
        return grouped.applyInArrow(
            lambda tile: config.link_tile(tile), "one bigint, other bigint"
        )

    first_pass = connected_components(verify_tiles(_leader_tiles(members)))
    second_pass = connected_components(
        verify_tiles(_remaining_tiles(members, first_pass))
    )
    labelled = nodes.select("digest", "node", F.col("node").alias("component"))
    labelled = materialize(
        relabel(relabel(labelled, "component", first_pass), "component", second_pass)
    )
    cluster_ids = materialize(
        labelled.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    clusters = labelled.join(cluster_ids, "component").select("digest", "class_id")
    return sketches.join(clusters, "digest").select(
        F.col("node").alias("doc_id"), "class_id"
    )


def _compute_sketches(
    docs: DataFrame, config: SimilarityConfig, **columns: str
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            config.sketch(batch).select(list(columns))
            for batch in split_batches(batches)
        )

    return materialize(
        docs.mapInArrow(
            sketch_batches,
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        )
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one node, along with the bucket's band and leader."""
    exploded = nodes.select(
        "node", "load", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = exploded.groupBy("bucket").agg(
        F.count("*").alias("size"), representative_node("node").alias("leader")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    return materialize(exploded.join(broadcast_if_small(shared_buckets), "bucket"))


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build first-pass tiles: hash-partition each leader's followers into blocks, each with the leader as its probe."""
    followers = (
        members.filter(F.col("node") != F.col("leader"))
        .select("leader", "node", "load")
        .distinct()
    )
    leaders = materialize(
        followers.groupBy("leader").agg(
            F.ceil(F.sum("load") / BLOCK_LOAD).alias("blocks")
        )
    )
    assigned = followers.join(leaders, "leader").withColumn(
        "block", F.pmod(F.xxhash64("node", "leader"), "blocks")
    )
    replicated = leaders.withColumns(
        {"node": F.col("leader"), "block": F.expr("explode(sequence(0, blocks - 1))")}
    )
    return (
        assigned.drop("load")
        .unionByName(replicated)
        .selectExpr(
            "struct(leader, block) AS tile",
            "0 AS band",
            "node",
            "node AS component",
            "node = leader AS probe",
        )
    )


def _remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build second-pass tiles covering every pair of a bucket's followers that are still in different components.

    Nodes outside the bucket's largest component go to the first `outer` blocks, and nodes inside it to the rest. Each
    tile pairs an outer block (the probes) with itself or a later block, so the largest component is never self-joined.
    """
    followers = members.filter(F.col("node") != F.col("leader")).withColumn(
        "component", F.col("node")
    )
    followers = materialize(relabel(followers.drop("leader"), "component", components))
    component_loads = followers.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load") / BLOCK_LOAD).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("outer"),
    )
    inner = F.col("inner")
    outer = F.col("outer")
    node_hash = F.xxhash64("node", "bucket")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    partner_blocks = F.explode(
        F.sequence(F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1)
    )
    assigned = followers.join(
        materialize(buckets.filter(outer > 0)), "bucket"
    ).withColumn("block", block)
    tile = F.struct(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    is_probe = (F.col("block") <= F.col("partner")).alias("probe")
    return assigned.withColumn("partner", partner_blocks).select(
        tile, "band", "node", "component", is_probe
    )
