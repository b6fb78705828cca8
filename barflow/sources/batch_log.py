"""A Parquet table written in numbered batches, used as the sink of a streaming query or a recurring job."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.common.scratch import materialize
from barflow.sources import paths
from barflow.sources.tables import empty_dataframe

COMPACT_EVERY = 10


def keep_latest_version(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for `BatchLog.fold` that keeps the row with the highest `version` per key."""
    return (
        lambda df: df.groupBy(*key)
        .agg(F.max_by(F.struct("*"), "version").alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class Manifest:
    """The directories that make up one snapshot of a table."""

    number: int = 0
    newest_batch: int = -1
    recent: list[int] = field(
        default_factory=list
    )  # IDs of the batches written since the last compaction
    sections: dict[str, int] = field(
        default_factory=dict
    )  # section -> batch ID of the compaction that contains it


@dataclass(frozen=True)
class BatchLog:
    """A table with idempotent writes: batch n is stored in `path`/batch=n and is committed once a `Manifest` lists it.

    Without `fold`, the table is the union of its batches. With it, batches are change sets and `fold` merges any set of
    them into the current rows; it must also accept its own output. Rows are partitioned by `section`, usually the day.
    Every few batches, the affected sections are compacted, so the cost of a write or of reading a section is
    independent of the table's age and of its other sections. Supports a single writer and any number of readers.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    section: str = "0"  # SQL partition expression that evaluates to a date or a number

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def next_id(self) -> int:
        return self._contents().newest_batch + 1

    def has(self, batch_id: int) -> bool:
        return batch_id < self.next_id()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. If `fold` is set, `df` must already be merged with it."""
        manifest = self._contents()
        if batch_id > manifest.newest_batch:
            self._write(
                df.select(self.columns),
                f"{self.path}/batch={batch_id}",
                self.partition_by,
            )
            manifest = self._commit(
                replace(
                    manifest, newest_batch=batch_id, recent=[*manifest.recent, batch_id]
                )
            )
        if len(manifest.recent) >= COMPACT_EVERY:
            self.compact()

    def add(self, df: DataFrame) -> None:
        self.write(df, self.next_id())

    def add_changes(self, df: DataFrame) -> DataFrame:
        """Write the rows of `df` that are not already in the table, and return the table. A rerun writes nothing."""
        batch_id = self.next_id()
        columns = [name for name in self.columns if name != "version"]
        if batch_id:
            df = materialize(df.select(columns).exceptAll(self.read().select(columns)))
        if not batch_id or not df.isEmpty():
            self.write(
                df.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id
            )
        return self.read()

    def read(self, sections: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given sections without listing or scanning the other compacted sections."""
        return self._read(
            self._contents(), None if sections is None else set(map(str, sections))
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._batches([batch_id])

    def sections_of(self, df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(self._section).distinct().collect()}

    def compact(self) -> None:
        """Merge the uncompacted batches into the sections they affect."""
        manifest = self._contents()
        if not manifest.recent:
            return
        affected_sections = self.sections_of(self._batches(manifest.recent))
        df = self._read(manifest, affected_sections).withColumn(
            "section", self._section
        )
        output_path = f"{self._compacted}/batch={manifest.newest_batch}"
        partition_columns = ("section", *self.partition_by)
        # Rebalance to split skewed sections across multiple tasks.
        self._write(
            df.hint("rebalance", *partition_columns), output_path, partition_columns
        )
        unchanged = {
            name: batch_id
            for name, batch_id in manifest.sections.items()
            if name not in affected_sections
        }
        rewritten = dict.fromkeys(
            paths.child_names(self.spark, output_path, "section="),
            manifest.newest_batch,
        )
        self._commit(replace(manifest, recent=[], sections=unchanged | rewritten))

    def superseded(self) -> list[str]:
        """List the directories that no future read or replay needs, so that a retention policy can expire them."""
        manifest = self._contents()
        older_ids = [
            n
            for n in map(int, paths.child_names(self.spark, self.path, "batch="))
            if n < manifest.newest_batch
        ]
        stale_dirs = [
            f"{self.path}/batch={batch_id}"
            for batch_id in sorted(older_ids)
            if batch_id not in manifest.recent
        ]
        for batch_id in map(
            int, paths.child_names(self.spark, self._compacted, "batch=")
        ):
            for name in paths.child_names(
                self.spark, f"{self._compacted}/batch={batch_id}", "section="
            ):
                if (
                    batch_id < manifest.newest_batch
                    and manifest.sections.get(name) != batch_id
                ):
                    stale_dirs.append(
                        f"{self._compacted}/batch={batch_id}/section={name}"
                    )
        return stale_dirs

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_compacted"

    @property
    def _section(self) -> Column:
        return F.coalesce(F.expr(self.section).cast("string"), F.lit("none"))

    def _read(self, manifest: Manifest, sections: set[str] | None) -> DataFrame:
        section_batches = {
            name: batch_id
            for name, batch_id in manifest.sections.items()
            if sections is None or name in sections
        }
        recent_df = self._batches(manifest.recent)
        df = self._scan(
            self._compacted,
            [
                f"batch={batch_id}/section={name}"
                for name, batch_id in section_batches.items()
            ],
        )
        df = df.unionByName(
            recent_df
            if sections is None
            else recent_df.filter(self._section.isin(sections))
        )
        is_merged = len(set(section_batches.values())) + len(manifest.recent) <= 1
        return df if is_merged or not self.fold else self.fold(df).select(self.columns)

    def _batches(self, batch_ids: list[int]) -> DataFrame:
        return self._scan(self.path, [f"batch={batch_id}" for batch_id in batch_ids])

    def _scan(self, base_path: str, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{subdir}" for subdir in subdirs)).select(
            self.columns
        )

    def _write(
        self, df: DataFrame, output_path: str, partition_columns: tuple[str, ...]
    ) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*partition_columns).parquet(output_path)

    def _contents(self) -> Manifest:
        """Load the latest manifest. Numbers are consecutive from 1, so binary search avoids a directory listing."""
        low, high = 0, 1
        while paths.exists(self.spark, self._note(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if paths.exists(self.spark, self._note(middle))
                else (low, middle)
            )
        return (
            Manifest(**json.loads(paths.read_marker(self.spark, self._note(low))))
            if low
            else Manifest()
        )

    def _commit(self, manifest: Manifest) -> Manifest:
        manifest = replace(manifest, number=manifest.number + 1)
        temp_path = self._note(f"draft-{uuid.uuid4().hex}")
        paths.write_marker(self.spark, temp_path, json.dumps(asdict(manifest)))
        paths.move_into_place(self.spark, temp_path, self._note(manifest.number))
        return manifest

    def _note(self, name: int | str) -> str:
        return f"{self.path}/_contents/{name}"
