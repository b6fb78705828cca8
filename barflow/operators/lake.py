"""CSV parsing and serialization for bars. Lines come from `barflow.sources.csv_lake` with their file's header."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.functions.parsing import (
    DECIMAL,
    INTEGER,
    matches,
    parse_number,
    parse_time,
)
from barflow.functions.times import format_timestamp
from barflow.operators.cleaning import deduplicate_bars
from barflow.operators.sequences import with_day
from barflow.schemas import OHLCV_COLUMNS

# Bit flags for the types a value can be parsed as, narrowest type first.
_TYPE_BITS = {"integer": 1, "double": 2, "timestamp": 4}


def bars_to_csv(
    bars: Column | str, value_columns: tuple[str, ...] = OHLCV_COLUMNS
) -> Column:
    """Serialize an array of bars as a daily file's CSV text. Numbers keep full precision; nulls become empty fields."""

    def format_line(bar: Column) -> Column:
        return F.array_join(
            F.array(
                format_timestamp(bar["ts"]),
                *(bar[name].cast("string") for name in value_columns),
            ),
            ",",
            "",
        )

    return F.concat_ws(
        "\n",
        F.lit(",".join(["timestamp", *value_columns])),
        F.transform(bars, format_line),
    )


def rows_to_quoted_csv(rows: Column) -> Column:
    """Serialize rows of arbitrary fields as CSV text, quoting fields that contain a comma, quote or line break."""

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(
        "\n",
        F.transform(
            rows, lambda row: F.array_join(F.transform(row, quote_if_needed), ",", "")
        ),
    )


def parse_quoted_fields(files: DataFrame) -> DataFrame:
    """Parse each file's CSV `text` into one row per data field, as a finite number or else as non-empty text."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    def tokenize(text: Column, terminator: str) -> Column:
        return F.regexp_extract_all(
            text, F.lit(f'((?:"[^"]*+"|[^"{terminator}]++)*+){terminator}'), 1
        )

    def parse_fields(line: Column) -> Column:
        return F.transform(tokenize(F.concat(line, F.lit(",")), ","), unquote)

    def zip_with_header(line: Column) -> Column:
        return F.zip_with(
            F.get("lines", 0), line, lambda name, text: F.array(name, text)
        )

    file_columns = [name for name in files.columns if name != "text"]
    parsed = with_columns_evaluated_once(
        files, lines=F.transform(tokenize(F.col("text"), "\n"), parse_fields)
    )
    lines = parsed.select(
        *file_columns,
        F.posexplode(F.transform("lines", zip_with_header)).alias("line", "pairs"),
    ).filter("line > 0")
    cells = lines.select(
        *file_columns, "line", F.posexplode("pairs").alias("position", "pair")
    )
    text = F.col("pair")[1]
    return with_columns_evaluated_once(cells, number_value=parse_number(text)).select(
        *file_columns,
        (F.col("line").cast("bigint") + 1).alias("line_no"),
        (F.col("position") + 1).alias("column_no"),
        F.col("pair")[0].alias("column_name"),
        "number_value",
        F.when(F.col("number_value").isNull() & (text != ""), text).alias("text_value"),
    )


def parse_lines(
    lines: DataFrame, value_columns: tuple[str, ...] = OHLCV_COLUMNS
) -> DataFrame:
    """Add `ts`, the `value_columns` and a `status` of 'ok', 'incomplete' or 'malformed' to each non-empty data line."""
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    tokenized = with_columns_evaluated_once(
        data_lines, fields=F.split("line_text", ",")
    )

    def get_field(name: str) -> Column:
        return F.when(
            _field_count_matches_header(),
            F.get("fields", F.array_position("header", name).cast("int") - 1),
        )

    text_columns = {
        f"{name}_text": get_field(name) for name in ("timestamp", *value_columns)
    }
    numeric_columns = {name: parse_number(f"{name}_text") for name in value_columns}
    parsed = with_columns_evaluated_once(
        tokenized.withColumns(text_columns),
        ts=parse_time("timestamp_text"),
        **numeric_columns,
    )
    is_complete = reduce(
        and_, (F.col(name).isNotNull() for name in ("ts", *value_columns))
    )
    status = (
        F.when(~_field_count_matches_header(), "malformed")
        .when(is_complete, "ok")
        .otherwise("incomplete")
    )
    return parsed.withColumn("status", status).drop("header", "fields", *text_columns)


def deduplicate_bars_per_file(lines: DataFrame) -> DataFrame:
    """Return one complete bar per file and timestamp, keeping the file's `day` regardless of the bar's date."""
    return deduplicate_bars(parse_lines(lines), key=("symbol", "day", "ts"))


def deduplicate_bars_across_files(lines: DataFrame) -> DataFrame:
    """Deduplicate complete bars across files, preferring the earliest `file_day`, and derive `day` from `ts`."""
    return with_day(
        deduplicate_bars(
            parse_lines(lines).withColumnRenamed("day", "file_day"),
            prefer=("file_day",),
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column per file, and flag whether it is as expected."""
    cells = (
        with_columns_evaluated_once(lines, fields=F.split("line_text", ","))
        .filter(_field_count_matches_header())
        .select(
            "file_path",
            "line_no",
            F.posexplode(F.arrays_zip("header", "fields")).alias("position", "cell"),
        )
    )
    text = F.col("cell.fields")
    has_value = (F.col("line_no") > 1) & ~text.isin("", "nan")
    type_mask = (
        F.when(matches(text, INTEGER), _TYPE_BITS["integer"] | _TYPE_BITS["double"])
        .when(matches(text, DECIMAL), _TYPE_BITS["double"])
        .when(parse_time(text).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )
    column_stats = cells.groupBy(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        F.col("cell.header").alias("column_name"),
    ).agg(
        F.count_if(has_value).alias("value_count"),
        F.bit_and(F.when(has_value, type_mask)).alias("fits"),
    )

    inferred_type = F.when(F.col("value_count") == 0, "none")
    for name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(F.col("fits").bitwiseAND(bit) != 0, name)
    name = F.col("column_name")
    dtype = F.col("inferred_type")
    is_expected = ((name == "timestamp") & (dtype == "timestamp")) | (
        name.isin(*OHLCV_COLUMNS) & dtype.isin("integer", "double")
    )
    schemas = column_stats.withColumn(
        "inferred_type", inferred_type.otherwise("string")
    )
    return schemas.withColumn("as_expected", is_expected).drop("fits")


def _field_count_matches_header() -> Column:
    return F.size("fields") == F.size("header")
