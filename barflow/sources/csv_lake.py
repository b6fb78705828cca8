"""The CSV lake, stored as a directory of daily files or as a Parquet archive with one row per line.

Both return the same columns: `file_path`, `symbol`, `day`, `line_no`, `line_text` and the file's `header` as an array.
Spark's CSV reader is unsuitable because it matches columns by position and the column order varies between files.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.hints import (
    with_columns_evaluated_once,
    listing_in_few_tasks,
    get_shuffle_partitions,
)
from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.lake_paths import (
    day_part,
    lake_path,
    path_matches_days,
    path_day,
    path_symbol,
)
from barflow.sources import paths
from barflow.sources.day_table import collect_distinct_days
from barflow.sources.tables import append_writer, read_parquet

FILE_COLUMNS = ["file_path", "symbol", "day"]
LINE_COLUMNS = [*FILE_COLUMNS, "line_no", "line_text", "header"]
MAX_BROADCAST_SPLITS = 100_000  # about 500 bytes per split

_PARTITION_PATTERN = r"day=([0-9-]+)/symbol=([^/]+)/"
_PART_FILE_PATTERN = r"(?:/part=[0-9]+)?/part-[^/]*\z"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LineArchive:
    spark: SparkSession
    path: str

    def files(self, days: list[date] | None = None) -> DataFrame:
        """List the daily files using only their header rows."""
        return self._headers(days).select(FILE_COLUMNS)

    def lines(
        self, days: list[date] | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        headers = materialize(_filter_by_files(self._headers(days), files))
        return salted_join(self._rows(days), headers, ["file_path"]).select(
            LINE_COLUMNS
        )

    def _rows(self, days: list[date] | None) -> DataFrame:
        df = read_parquet(self.spark, self.path, schemas.LAKE_LINE_SCHEMA)
        return (
            df
            if days is None
            else df.filter(path_matches_days(F.col("file_path"), days))
        )

    def _headers(self, days: list[date] | None) -> DataFrame:
        headers = (
            self._rows(days)
            .filter(F.col("line_no") == 1)
            .withColumn("header", F.split("line_text", ","))
        )
        parsed_df = with_columns_evaluated_once(
            headers, symbol=path_symbol("file_path"), day=path_day("file_path")
        )
        return parsed_df.filter(F.col("day").isNotNull()).select(
            *FILE_COLUMNS, "header"
        )


@dataclass(frozen=True)
class CsvLake:
    """A lake that stores each symbol and day at <symbol>/<year>/<month>/data_<day>.csv.

    A directory of part files, each with a header, may use that path or Spark's layout, day=<date>/symbol=<symbol>.
    """

    spark: SparkSession
    path: str

    def files(self, days: list[date] | None = None) -> DataFrame:
        """List the daily files without reading their contents."""
        uris_df = (
            self._scan("binaryFile", days)
            .select("uri")
            .coalesce(get_shuffle_partitions(self.spark))
        )
        return self._named(uris_df).select(FILE_COLUMNS).distinct()

    def texts(self) -> DataFrame:
        """Read each file in full into a `text` column. Use only when the files are known to be small."""
        files = self._named(self._scan("binaryFile", None))
        return files.select(
            *FILE_COLUMNS, F.col("content").cast("string").alias("text")
        )

    def lines(
        self, days: list[date] | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Read the lines of the daily files, optionally filtered to `days` and to the (symbol, day) pairs in `files`.

        Lines end with LF, CR or CRLF. Files of any size are read in input splits: lines are numbered within their
        split, then offset by the line count of the day's preceding splits and part files.
        """
        lines = self._scan("text", days).withColumn(
            "place", F.monotonically_increasing_id()
        )
        splits = lines.groupBy("uri", "split").agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min_by("value", "place").alias("top_line"),
        )
        day_window = Window.partitionBy("file_path").orderBy("uri", "split")
        has_repeated_header = (F.col("split") == 0) & (
            F.row_number().over(day_window) > 1
        )
        splits = _filter_by_files(self._named(splits), files).withColumn(
            "first", F.col("first") + has_repeated_header.cast("int")
        )
        line_offset = F.sum(F.col("last") - F.col("first") + 1).over(
            day_window
        ) - F.col("last")
        header = F.split(
            F.first("top_line").over(
                Window.partitionBy("file_path", "uri").orderBy("split")
            ),
            ",",
        )
        splits = materialize(
            splits.withColumns({"shift": line_offset, "header": header}).drop(
                "top_line", "last"
            )
        )
        # Hint a hash join: highly compressed paths and headers mislead size estimates, and paths are slow to sort.
        splits = splits.hint(
            "broadcast" if splits.count() <= MAX_BROADCAST_SPLITS else "shuffle_hash"
        )
        return (
            lines.join(splits, ["uri", "split"])
            .filter(F.col("place") >= F.col("first"))
            .withColumns(
                {
                    "line_no": F.col("place") + F.col("shift"),
                    "line_text": F.col("value"),
                }
            )
            .select(LINE_COLUMNS)
        )

    def _scan(self, source: str, days: list[date] | None) -> DataFrame:
        """Read the lake in the `source` format, adding each row's file `uri` and `split` offset.

        Only the months covering `days` are listed, and only the files for those days are opened.
        """
        pattern = paths.escape_glob(self.path)
        uri = F.col("_metadata.file_path")
        if days:
            month_globs = {
                f"*/{day.year}/{day.month},day={day.isoformat()[:8]}*" for day in days
            }
            pattern += f"/{{{','.join(sorted(month_globs))}}}"
        reader = self.spark.read.format(source).options(
            recursiveFileLookup=True, pathGlobFilter="{data_*.csv,part-*}"
        )
        try:
            with listing_in_few_tasks(self.spark):
                df = reader.load([] if days == [] else [pattern])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = reader.load([])
        if days:
            matches_file_name = F.regexp_extract(
                uri, r"/(\d+/\d+/data_\d+\.csv)(?:/.+)?\z", 1
            ).isin(*map(day_part, days))
            df = df.filter(
                matches_file_name
                | F.regexp_extract(uri, _PARTITION_PATTERN, 1).isin(*map(str, days))
            )
        return df.select(
            "*", uri.alias("uri"), F.col("_metadata.file_block_start").alias("split")
        )

    def _named(self, df: DataFrame) -> DataFrame:
        """Derive `FILE_COLUMNS` from `uri`, dropping rows whose path has no valid day."""
        root_depth = len(re.split("/+", paths.qualified(self.spark, self.path)))
        df = with_columns_evaluated_once(
            df,
            location=_percent_decode(
                F.regexp_replace("uri", rf"\A(?:[^/]+/+){{{root_depth}}}", "")
            ),
        )
        partition_day, partition_symbol = (
            F.regexp_extract("location", rf"\A{_PARTITION_PATTERN}", group)
            for group in (1, 2)
        )
        encoded_symbol = F.when(
            partition_symbol == "", path_symbol("location")
        ).otherwise(partition_symbol)
        symbol = F.when(encoded_symbol.isin("%", _EMPTY_PARTITION_VALUE), "").otherwise(
            _percent_decode(encoded_symbol)
        )
        day = F.coalesce(
            path_day(F.regexp_replace("location", _PART_FILE_PATTERN, "")),
            partition_day.try_cast("date"),
        )
        df = with_columns_evaluated_once(df, symbol=symbol, day=day).filter(
            F.col("day").isNotNull()
        )
        return df.withColumn("file_path", lake_path("symbol", "day")).drop("location")


Lake = CsvLake | LineArchive


def open_lake(spark: SparkSession, location: str) -> Lake:
    return (
        LineArchive(spark, location)
        if location.rstrip("/").endswith(".parquet")
        else CsvLake(spark, location)
    )


def write_day_files(files: DataFrame, lake_dir: str, replace: bool) -> None:
    """Write each row's `text` to the file for its `symbol` and `day`, or to a part file given a numeric `part` column.

    On a mounted file system, where renames are cheap and atomic, tasks write staging files and rename them to their
    final paths. Elsewhere Spark writes and commits one directory per symbol and day, which costs far more per file.
    """
    spark = files.sparkSession
    root = paths.mounted_path(files.sparkSession, lake_dir)
    partition_cols = ["day", "symbol"]
    if "part" in files.columns:
        files = files.withColumn("part", F.format_string("%08d", "part"))
        partition_cols = [*partition_cols, "part"]
    files = files.select(*partition_cols, "text")
    if root:
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        content = F.concat_ws("", "text", F.lit("\n")).cast("binary")
        write_files = _write_parts if "part" in partition_cols else _write_single_files
        (root / staging_dir).mkdir(parents=True)
        write_files(
            files.select(*partition_cols, content.alias("content")),
            root / staging_dir,
            root,
            replace,
        )
        paths.remove_temp_folder(spark, f"{lake_dir}/{staging_dir}")
    elif replace:
        files.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*partition_cols).text(lake_dir)
    else:
        existing_files = materialize(
            CsvLake(spark, lake_dir).files(collect_distinct_days(files))
        )
        append_writer(
            files.join(existing_files, ["day", "symbol"], "left_anti")
        ).partitionBy(*partition_cols).text(lake_dir)


def escape_folder_name(symbol: str) -> str:
    """Percent-encode characters in a symbol that would split a path, hide a directory or allow path traversal."""
    return (
        re.sub(
            r"\A[._]|[%/\\:\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", symbol
        )
        or "%"
    )


def _write_single_files(
    files: DataFrame, drafts: Path, root: Path, replace: bool
) -> None:
    def write_partition(rows: Iterator[Row]) -> None:
        rows_to_write = (
            row for row in rows if replace or not _day_file_path(root, row).exists()
        )
        for row, staged_path in _write_staging_files(rows_to_write, drafts):
            _commit_staged(staged_path, _day_file_path(root, row), replace)

    files.foreachPartition(write_partition)


def _write_parts(parts: DataFrame, drafts: Path, root: Path, replace: bool) -> None:
    """Stage part files from any task. The shuffle is a barrier: no day is committed until all parts are written."""

    def get_staging_dir(row: Row) -> Path:
        return (
            drafts
            / uuid.uuid5(uuid.NAMESPACE_URL, _day_file_path(root, row).as_uri()).hex
        )

    def write_partition(rows: Iterator[Row]) -> Iterator[tuple[str, str]]:
        for row, staged_path in _write_staging_files(rows, drafts):
            _commit_staged(
                staged_path, get_staging_dir(row) / f"part-{row.part}.csv", replace=True
            )
            yield str(get_staging_dir(row)), str(_day_file_path(root, row))

    def commit_day(day_paths: tuple[str, str]) -> None:
        staged_path, target = map(Path, day_paths)
        if staged_path.exists():
            _commit_staged(staged_path, target, replace)

    parts.rdd.mapPartitions(write_partition).distinct().foreach(commit_day)


def _write_staging_files(
    rows: Iterator[Row], drafts: Path
) -> Iterator[tuple[Row, Path]]:
    for row in rows:
        staged_path = drafts / uuid.uuid4().hex
        staged_path.write_bytes(row.content)
        yield row, staged_path


def _day_file_path(root: Path, row: Row) -> Path:
    return root / escape_folder_name(row.symbol or "") / day_part(row.day)


def _commit_staged(staged_path: Path, target: Path, replace: bool) -> None:
    """Commit a staged file or directory with one atomic rename, so a task that fails midway is safe to retry."""
    if replace or not target.exists():
        target.parent.mkdir(parents=True, exist_ok=True)
        staged_path.replace(target)


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _filter_by_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    return (
        df
        if files is None
        else df.join(files.select("symbol", "day"), ["symbol", "day"], "left_semi")
    )
