"""A Parquet table partitioned by day. Any Spark job can read it, but concurrent writers are not supported."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.common.hints import get_shuffle_partitions
from barflow.sources import paths
from barflow.sources.tables import append_writer, empty_dataframe

BAR_KEY = ["symbol", "day", "ts"]


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted, distinct, non-null `day` values. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        row.day for row in df.select("day").distinct().collect() if row.day is not None
    )


def repartition_by_day(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Range-partition by day and symbol for writing, so a skewed day is spread across many tasks.

    Windows over symbol and day need no further shuffle. `extra_keys` can also split a single symbol and day.
    """
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "day", "symbol", *extra_keys
    )


@dataclass(frozen=True)
class DayTable:
    """Write methods expect `repartition_by_day` output; other input is stored correctly, but in many small files."""

    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in paths.child_names(self.spark, self.path, "day=")
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only `days` without listing or opening the files of other partitions."""
        if days is None:
            input_paths = [self.path] if paths.exists(self.spark, self.path) else []
        else:
            input_paths = [
                self._folder(day) for day in sorted(set(days).intersection(self.days()))
            ]
        if not input_paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*input_paths)
            .select(self.columns)
        )

    def read_month(self, year: int, month: int) -> DataFrame:
        return self.read(
            day for day in self.days() if (day.year, day.month) == (year, month)
        )

    def days_touched_by(self, df: DataFrame) -> list[date]:
        """Recover any interrupted write, then return the existing days that overlap `df`. Call before writing."""
        self.recover()
        existing_days = set(self.days())
        return (
            sorted(existing_days.intersection(collect_distinct_days(df)))
            if existing_days
            else []
        )

    def append(self, df: DataFrame) -> None:
        self.recover()
        append_writer(self._sorted(df)).partitionBy("day").parquet(self.path)

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in `df`, leaving the others unchanged."""
        self.recover()
        self._swap_in(df)

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Delete the existing rows that match `scope` on all of its columns, and insert `df`.

        Scoping by day overwrites whole partitions, by symbol and day preserves other symbols, and by full key is an
        upsert. Days outside the scope are not written. Existing partitions are rewritten from a complete staged copy,
        which `recover` uses to finish the write if this run is interrupted.
        """
        affected_days = self.days_touched_by(scope)
        if not affected_days:
            self._swap_in(df)
            return
        retained_df = self.read(affected_days).join(scope, scope.columns, "left_anti")
        staging_dir = f"{self.path}/_staged/{uuid.uuid4().hex}"
        self._sorted(
            repartition_by_day(retained_df.unionByName(df.select(self.columns)))
        ).write.parquet(staging_dir)
        paths.write_marker(
            self.spark, f"{staging_dir}/_READY", " ".join(map(str, affected_days))
        )
        self._apply(staging_dir)
        paths.remove_temp_folder(self.spark, staging_dir)

    def recover(self) -> None:
        """Finish a replacement that an earlier run staged but did not complete."""
        for name in paths.child_names(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            if paths.read_marker(self.spark, f"{staging_dir}/_READY"):
                self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> None:
        affected_days = map(
            date.fromisoformat,
            paths.read_marker(self.spark, f"{staging_dir}/_READY").split(),
        )
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir)
        self._swap_in(staged_df)
        for empty_day in set(affected_days).difference(
            collect_distinct_days(staged_df)
        ):
            staged_df.drop("day").limit(0).write.mode("overwrite").parquet(
                self._folder(empty_day)
            )
        paths.write_marker(self.spark, f"{staging_dir}/_READY", "")

    def _swap_in(self, df: DataFrame) -> None:
        writer = (
            self._sorted(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("day").parquet(self.path)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.select(self.columns).sortWithinPartitions("day", "symbol", "ts")

    def _folder(self, day: date) -> str:
        return f"{self.path}/day={day}"
