"""Real and predicted series in the serving layer: puts, the resulting points, and wide-column store cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.functions.parsing import is_finite, parse_number, parse_time
from barflow.functions.times import add_seconds, format_timestamp
from barflow.operators.sequences import top_per_group
from barflow.schemas import HORIZON_SECONDS, PRED, REAL, MAX_RECENT_POINTS

PRICE_CELL = "price:close"
TIME_CELL = "time:timestamp"


def forecast_time(ts: Column | str = "ts") -> Column:
    return add_seconds(ts, HORIZON_SECONDS)


def valid_puts(puts: DataFrame) -> DataFrame:
    return puts.filter(F.col("ts").isNotNull() & is_finite("close"))


def last_write_wins(puts: DataFrame) -> DataFrame:
    """Return the `close` and `seq` of the latest valid put per series, symbol and timestamp, and the key's `put_count`.

    The output can be combined with newer puts and passed in again for incremental updates.
    """
    put_count = F.col("put_count") if "put_count" in puts.columns else F.lit(1)
    return (
        valid_puts(puts)
        .groupBy("series", "symbol", "ts")
        .agg(
            F.max_by("close", "seq").alias("close"),
            F.max("seq").alias("seq"),
            F.sum(put_count).alias("put_count"),
        )
    )


def forecasts_to_puts(scored_ticks: DataFrame) -> DataFrame:
    """Emit a real put for each tick and, if it has a `prediction`, a predicted put one forecast horizon later."""
    real_put = F.struct(F.lit(REAL).alias("series"), "ts", "close")
    pred_put = F.struct(
        F.lit(PRED).alias("series"),
        forecast_time().alias("ts"),
        F.col("prediction").alias("close"),
    )
    return scored_ticks.select(
        "seq", "symbol", F.inline(F.array(real_put, pred_put))
    ).filter(F.col("close").isNotNull())


def align_real_and_predicted(puts: DataFrame) -> DataFrame:
    """Return `real_close`, `pred_close` and their `error` per symbol and timestamp.

    Equivalent to a full outer join of the two series, implemented as a single aggregation.
    """
    closes = (
        F.max_by("close", _value_for_series(series, F.col("seq"))).alias(
            f"{series}_close"
        )
        for series in (REAL, PRED)
    )
    aligned = valid_puts(puts).groupBy("symbol", "ts").agg(*closes)
    return aligned.withColumn("error", F.col("pred_close") - F.col("real_close"))


def latest_per_series(puts: DataFrame) -> DataFrame:
    """Return the point with the latest timestamp per series and symbol. Also supports streaming DataFrames."""
    latest = (
        valid_puts(puts)
        .groupBy("series", "symbol")
        .agg(F.max(F.struct("ts", "seq", "close")).alias("latest"))
    )
    return latest.select("series", "symbol", "latest.ts", "latest.close", "latest.seq")


def pivot_latest_points(puts: DataFrame) -> DataFrame:
    """Return one row per symbol with the latest point of each series."""
    point = F.struct("ts", "seq", "close")
    latest = (
        valid_puts(puts)
        .groupBy("symbol")
        .agg(*(F.max(_value_for_series(s, point)).alias(s) for s in (REAL, PRED)))
    )
    fields = (
        F.col(series)[name].alias(f"{series}_{name}")
        for series in (REAL, PRED)
        for name in ("ts", "close")
    )
    return latest.select("symbol", *fields)


def recent_points(
    points: DataFrame,
    count: int = MAX_RECENT_POINTS,
    newer_if_greater: tuple[str, ...] = (),
) -> DataFrame:
    """Return the latest `count` points per series and symbol, with a `recency` rank starting at 1."""
    order = [F.desc(name) for name in ("ts", *newer_if_greater)]
    return top_per_group(points, ["series", "symbol"], order, count, "recency")


def encode_cells(points: DataFrame) -> DataFrame:
    """Encode each point as two UTF-8 cells with the row key <symbol>|<time>."""
    cells = F.create_map(
        F.lit(TIME_CELL),
        format_timestamp("ts"),
        F.lit(PRICE_CELL),
        F.col("close").cast("string"),
    )
    return points.select(
        F.concat_ws("|", "symbol", format_timestamp("ts")).alias("row_key"),
        "series",
        F.col("seq").alias("put_seq"),
        F.explode(cells.cast("map<string,binary>")).alias("qualifier", "cell_value"),
    )


def decode_cells(cells: DataFrame) -> DataFrame:
    """Decode the latest cells into one typed point per series and row key.

    The `status` column is 'ok', 'missing_cell' or 'unreadable'.
    """

    def get_latest_value(qualifier: str) -> Column:
        # Unlike `decode`, a cast tolerates invalid UTF-8; such values fail to parse later instead.
        return F.max_by(
            "cell_value", F.when(F.col("qualifier") == qualifier, F.col("put_seq"))
        ).cast("string")

    raw_points = cells.groupBy("series", "row_key").agg(
        get_latest_value(TIME_CELL).alias("time"),
        get_latest_value(PRICE_CELL).alias("price"),
    )
    status = (
        F.when(F.col("time").isNull() | F.col("price").isNull(), "missing_cell")
        .when(F.col("ts").isNull() | F.col("close").isNull(), "unreadable")
        .otherwise("ok")
    )
    symbol = F.regexp_replace("row_key", r"\|[^|]*+\z", "")
    return with_columns_evaluated_once(
        raw_points, ts=parse_time("time"), close=parse_number("price")
    ).select(
        "series",
        "row_key",
        symbol.alias("symbol"),
        "ts",
        "close",
        status.alias("status"),
    )


def _value_for_series(series: str, value: Column) -> Column:
    return F.when(F.col("series") == series, value)
