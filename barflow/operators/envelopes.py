"""Bar envelopes: column-major JSON such as {"timestamp": {"0": "2024-01-05 00:00:00"}, "open": {"0": 12.3}, ...}."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.common.scratch import materialize
from barflow.functions.arrays import consecutive_runs
from barflow.functions.lake_paths import lake_path
from barflow.functions.parsing import (
    finite_or_null,
    parse_json_object,
    parse_json_value,
    let,
    matches,
    parse_time,
)
from barflow.functions.times import day_of, format_timestamp
from barflow.operators.sequences import with_preceding_max
from barflow.operators.ticks import fill_missing_symbol
from barflow.schemas import OHLCV_COLUMNS

INDEX_BLOCK_BITS = 20


def parse_envelopes(
    messages: DataFrame, values: tuple[str, ...] = OHLCV_COLUMNS
) -> DataFrame:
    """Add `bars`: structs of `row_idx`, `ts` and `values`, one per index of the timestamp map, in index order.

    Missing or invalid values become null. `bars` itself is null if the payload cannot be parsed.
    """
    return with_columns_evaluated_once(
        fill_missing_symbol(messages), bars=_parse_bars(values)
    )


def explode_envelope_bars(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per bar, including incomplete and duplicate bars."""
    return envelopes.select("seq", "symbol", F.inline("bars")).select(
        "seq", "row_idx", "symbol", "ts", *OHLCV_COLUMNS
    )


def with_lake_day(envelopes: DataFrame) -> DataFrame:
    """Add each parsed envelope's lake partition `day`: the date of its last valid timestamp, or null if it has none."""
    return envelopes.withColumn("day", day_of(_boundary_timestamp(-1)))


def first_envelope_per_day(envelopes: DataFrame, content: str = "bars") -> DataFrame:
    """Return the `seq` and `content` of the first envelope per symbol and `day`, the one written to the lake."""
    dated_envelopes = envelopes.filter(F.col("day").isNotNull())
    return dated_envelopes.groupBy("symbol", "day").agg(
        F.min("seq").alias("seq"), F.min_by(content, "seq").alias(content)
    )


def raw_payload_rows() -> Column:
    """Convert a parseable payload to rows of strings: a header of all map names, then one row per index, in order.

    NaN is formatted as "nan" and JSON null as "None". Missing entries are null.
    """

    def format_value(_: Column, entry: Column) -> Column:
        text = F.try_variant_get(entry, "$", "string")
        is_nan = (text == "NaN") & (F.schema_of_variant(entry) != "STRING")
        return F.when(is_nan, "nan").otherwise(F.coalesce(text, F.lit("None")))

    def to_string_map(_: Column, value: Column) -> Column:
        return F.transform_values(
            F.try_variant_get(value, "$", "map<string,variant>"), format_value
        )

    def transpose_to_rows(maps: Column) -> Column:
        times = maps["timestamp"]
        entries = _entries(
            times, F.transform(F.map_keys(times), lambda key, pos: pos).alias("place")
        )
        index_pairs = F.sort_array(
            F.transform(
                entries, lambda entry: F.array(_row_index(entry), entry["place"])
            )
        )
        positions = F.transform(
            F.filter(index_pairs, lambda pair: pair[0].isNotNull()),
            lambda pair: pair[1],
        )
        columns = F.transform(
            F.map_values(maps), lambda column: _align_to_timestamps(times, column)
        )
        rows = let(
            columns,
            lambda cols: F.transform(
                positions, lambda pos: F.transform(cols, lambda col: col[pos])
            ),
        )
        return F.array_prepend(rows, F.map_keys(maps))

    parsed = F.transform_values(
        parse_json_value("payload", "map<string,variant>"), to_string_map
    )
    return let(
        F.map_filter(parsed, lambda name, entries: entries.isNotNull()),
        transpose_to_rows,
    )


def envelope_manifest(messages: DataFrame) -> DataFrame:
    """Return each envelope's row count, time range, lake path and status.

    The status is one of 'landed', 'skipped', 'empty' or 'unreadable'.
    """
    summaries = parse_envelopes(messages, values=()).select(
        "seq",
        "symbol",
        F.array_size("bars").cast("bigint").alias("row_count"),
        _boundary_timestamp(1).alias("first_ts"),
        _boundary_timestamp(-1).alias("last_ts"),
    )
    path = F.when(F.col("last_ts").isNotNull(), lake_path("symbol", day_of("last_ts")))
    summaries = materialize(summaries.withColumn("lake_path", path))
    # Including seq in the join key avoids skew when many envelopes share a path.
    first_per_path = summaries.groupBy("lake_path").agg(
        F.min("seq").alias("seq"), F.lit(True).alias("wins")
    )
    status = (
        F.when(F.col("row_count").isNull(), "unreadable")
        .when(F.col("lake_path").isNull(), "empty")
        .when(F.col("wins"), "landed")
        .otherwise("skipped")
    )
    return summaries.join(first_per_path, ["lake_path", "seq"], "left").select(
        "seq",
        "symbol",
        status.alias("status"),
        "row_count",
        "first_ts",
        "last_ts",
        "lake_path",
    )


def find_missing_ranges(messages: DataFrame) -> DataFrame:
    """Find the ranges of row indices, between 0 and each symbol's maximum, that appear in no parseable envelope.

    Each envelope is reduced to its runs of consecutive indices (usually just one) before the shuffle.
    """
    runs = parse_envelopes(messages, values=()).select(
        "symbol", F.inline(let(F.array_distinct("bars.row_idx"), consecutive_runs))
    )
    runs = materialize(runs.groupBy("symbol", "low").agg(F.max("high").alias("high")))
    bucketed_runs = runs.withColumn("block", F.shiftright("low", INDEX_BLOCK_BITS))
    preceding_max = F.coalesce("reached", F.lit(-1))
    return (
        with_preceding_max(bucketed_runs, F.col("high"), ["low"], "reached", "block")
        .filter(F.col("low") - 1 > preceding_max)
        .select(
            "symbol",
            (preceding_max + 1).alias("first_index"),
            (F.col("low") - 1).alias("last_index"),
            (F.col("low") - 1 - preceding_max).alias("missing_rows"),
        )
    )


def pack_envelopes(bars: DataFrame) -> DataFrame:
    """Serialize bars into one message per symbol and `batch_no`. The bars must have a `row_idx`."""
    batches = bars.groupBy("symbol", "batch_no").agg(
        F.min("row_idx").alias("first_index"),
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "row_idx", format_timestamp("ts").alias("timestamp"), *OHLCV_COLUMNS
                )
            )
        ).alias("bars"),
    )
    maps = (
        F.map_from_arrays("bars.row_idx", f"bars.{name}").alias(name)
        for name in ("timestamp", *OHLCV_COLUMNS)
    )
    return batches.withColumn("payload", F.to_json(F.struct(*maps))).drop("bars")


def _boundary_timestamp(position: int) -> Column:
    """Return the first (1) or last (-1) valid timestamp in index order."""
    return F.try_element_at(F.array_compact("bars.ts"), F.lit(position))


@cache
def _parse_bars(values: tuple[str, ...]) -> Column:
    return let(_parse_column_maps(values), lambda maps: _maps_to_bars(maps, values))


def _parse_column_maps(values: tuple[str, ...]) -> Column:
    """Parse the payload's column maps. One unexpected string value fails the typed parse, so fall back to variants."""

    def build_schema(time_type: str, value_type: str) -> str:
        return ", ".join(
            [f"timestamp {time_type}", *(f"{name} {value_type}" for name in values)]
        )

    def to_double(_: Column, entry: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(entry).isin("STRING", "BOOLEAN"),
            F.try_variant_get(entry, "$", "double"),
        )

    def cast_variants(variants: Column) -> Column:
        value_maps = (
            F.transform_values(
                F.try_variant_get(variants[name], "$", "map<string,variant>"), to_double
            ).alias(name)
            for name in values
        )
        return F.struct(
            F.try_variant_get(variants["timestamp"], "$", "map<string,string>").alias(
                "timestamp"
            ),
            *value_maps,
        )

    return F.coalesce(
        parse_json_object(
            "payload", build_schema("map<string,string>", "map<string,double>")
        ),
        let(
            parse_json_object("payload", build_schema("variant", "variant")),
            cast_variants,
        ),
    )


def _maps_to_bars(maps: Column, values: tuple[str, ...]) -> Column:
    times = maps["timestamp"]

    def build_bar(entry: Column) -> Column:
        return F.struct(
            _row_index(entry).alias("row_idx"),
            parse_time(entry["time"]).alias("ts"),
            *(finite_or_null(entry[name]).alias(name) for name in values),
        )

    columns = (
        F.coalesce(_align_to_timestamps(times, maps[name]), F.array()).alias(name)
        for name in values
    )
    entries = _entries(times, F.map_values(times).alias("time"), *columns)
    return F.sort_array(
        F.filter(
            F.transform(entries, build_bar), lambda bar: bar["row_idx"].isNotNull()
        )
    )


def _align_to_timestamps(times: Column, column: Column) -> Column:
    # Key lookups would scan the map once per bar. map_zip_with returns the timestamp map's keys first, in order.
    zipped = F.map_zip_with(times, column, lambda key, time, value: value)
    return F.map_values(
        F.when(F.map_keys(column) == F.map_keys(times), column).otherwise(zipped)
    )


def _entries(times: Column, *columns: Column) -> Column:
    """Zip each `index` of the timestamp map with its values in `columns`.

    Numerically equal keys such as "7" and "007" are deduplicated, keeping the shortest.
    """

    def add_sort_key(entry: Column) -> Column:
        return F.struct(
            _row_index(entry).alias("number"),
            F.length(entry["index"]),
            entry.alias("entry"),
        )

    def keep_first_per_index(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, pos: ~item["number"].eqNullSafe(
                F.get(ordered, pos - 1)["number"]
            ),
        )

    def deduplicate(entries: Column) -> Column:
        return let(
            F.sort_array(F.transform(entries, add_sort_key)), keep_first_per_index
        )["entry"]

    has_padded_keys = F.exists(
        F.map_keys(times), lambda key: key.startswith("0") & (key != "0")
    )
    zipped = F.arrays_zip(F.map_keys(times).alias("index"), *columns)
    return let(
        zipped,
        lambda entries: F.when(has_padded_keys, deduplicate(entries)).otherwise(
            entries
        ),
    )


def _row_index(entry: Column) -> Column:
    return F.when(matches(entry["index"], "[0-9]+"), entry["index"].try_cast("bigint"))
