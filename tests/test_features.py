"""Tests for feature engineering against hand-computed values, and for dataset splits."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.ml.splits import random_split
from barflow.operators.cleaning import (
    ConstraintError,
    deduplicate_bars,
    validate_constraints,
)
from barflow.operators.features import feature_rows, file_feature_rows, lookback_windows
from barflow.operators.quality import find_price_spikes
from barflow.operators.timeline import slice_at
from barflow.queries.features import train_test_split
from barflow.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.made_up import START, flat_bar, minute


def make_bars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_SCHEMA)


def test_rolling_window_spans_six_bars_regardless_of_time_gaps(spark):
    bars_df = make_bars_df(
        spark, [flat_bar("A", minute(close**2), float(close)) for close in range(1, 9)]
    )
    rows = feature_rows(bars_df).orderBy("ts").collect()
    assert [row.future_close for row in rows] == [3, 4, 5, 6, 7, 8]
    assert [row.moving_avg for row in rows] == [1.5, 2, 2.5, 3, 3.5, 4.5]
    assert [row.volatility for row in rows] == pytest.approx(
        [0.707107, 1, 1.290994, 1.581139, 1.870829, 1.870829]
    )


def test_windows_reset_at_midnight_and_constant_closes_have_zero_volatility(spark):
    rows = (
        feature_rows(
            make_bars_df(spark, [flat_bar("A", minute(n), 0.1) for n in range(-4, 4)])
        )
        .orderBy("ts")
        .collect()
    )
    assert [(row.ts, row.volatility) for row in rows] == [
        (minute(n), 0.0) for n in (-3, -2, 1, 2)
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 1440])
def test_features_exclude_first_and_last_bar_of_day(spark, count):
    bars_df = make_bars_df(
        spark, [flat_bar("A", minute(n), 1.0 + n) for n in range(count)]
    )
    assert feature_rows(bars_df).count() == max(count - 2, 0)


def test_multi_date_file_features_match_single_window_features(spark):
    bars_per_day = [1, 1, 2, 5, 6, 7, 1, 11, 12, 13, 40, 3]
    timestamps = [
        minute(1440 * day + n)
        for day, bar_count in enumerate(bars_per_day)
        for n in range(bar_count)
    ]
    bars_df = make_bars_df(
        spark, [flat_bar("A", ts, math.sin(n)) for n, ts in enumerate(timestamps)]
    )
    bars_df = bars_df.withColumn("day", F.lit(START.date()))
    assert_same_rows(file_feature_rows(bars_df), feature_rows(bars_df), exact=True)


def test_detects_spikes_on_short_days_and_at_midnight_but_ignores_level_shifts_and_noise(
    spark,
):
    closes_by_symbol = {
        "short": [1, 1000, 1],
        "midnight": [10, 10.1, 0, 10.2],
        "step": [1, 1, 1000, 1000],
        "noisy": [10, 15, 20, 10, 20, 10],
        "one tick": [100, 100, 100.1, 100],
        "ends": [1000, 1, 1, 1, 1000],
    }
    rows = [
        flat_bar(symbol, minute(n - 2), 1.0 * close)
        for symbol in closes_by_symbol
        for n, close in enumerate(closes_by_symbol[symbol])
    ]
    assert sorted(find_price_spikes(make_bars_df(spark, rows)).collect()) == [
        ("midnight", START, 0, 10.1, 10.2, pytest.approx(0.1)),
        ("short", minute(-1), 1000, 1, 1, 0),
    ]


def test_deduplication_prefers_complete_bars(spark):
    duplicates = [
        flat_bar("A", START, close)
        for close in (None, math.nan, -math.inf, 3.0, 2.0, 2.0)
    ]
    assert [
        tuple(row)
        for row in deduplicate_bars(make_bars_df(spark, duplicates)).collect()
    ] == [flat_bar("A", START, 2.0)]


@pytest.mark.parametrize("closes", [[1.0, 2.0], [None]], ids=["repeated key", "null"])
def test_constraint_violations_raise_error(spark, closes):
    with pytest.raises(ConstraintError, match="1 keys break"):
        validate_constraints(
            make_bars_df(spark, [flat_bar("A", START, close) for close in closes]),
            ["symbol", "ts"],
        )


def test_lookback_window_supports_each_close_on_a_different_day(spark):
    weekly_bars_df = make_bars_df(
        spark, [flat_bar("A", minute(n * 7 * 1440), float(n)) for n in range(34)]
    )
    windows = lookback_windows(weekly_bars_df).orderBy("ts").collect()
    assert [row.closes for row in windows] == [
        list(range(start, start + 32)) for start in range(3)
    ]
    assert [row.future_close for row in windows] == [32, 33, None]


def test_slices_have_no_overlaps_or_gaps_when_cursor_splits_tied_timestamps(spark):
    timestamps = [datetime(2024, 1, 4, 23, 59), START, minute(1)]
    rows = [
        flat_bar(symbol, ts, 1.0)
        for ts in timestamps
        for symbol in ("A", "B", "a", "b", "Ω")
    ]
    slices = [
        slice_at(make_bars_df(spark, rows[::-1]), cursor, size=4).collect()
        for cursor in range(0, 20, 4)
    ]
    assert [tuple(row) for slice_rows in slices for row in sorted(slice_rows)] == [
        (n, *row) for n, row in enumerate(rows)
    ]


def test_random_split_ratios_match_independent_sampling(spark, tables):
    examples = train_test_split(spark, tables).toPandas()
    assert (
        len(examples) == feature_rows(load_table(spark, tables, "stored_bars")).count()
    )
    is_test = examples["split"] == "test"
    for groups in map(
        is_test.groupby, (lambda _: "all", examples["symbol"], examples["ts"].dt.date)
    ):
        assert (
            abs(groups.sum() - 0.2 * groups.size()) <= 2.5 * groups.size() ** 0.5 + 2
        ).all()


def test_random_split_is_independent_of_partitioning_and_other_rows(spark, tables):
    bars_df = load_table(spark, tables, "stored_bars")
    is_low_price = F.col("close") < 100
    assert (
        random_split(bars_df.where(is_low_price).repartition(7))
        .exceptAll(random_split(bars_df))
        .isEmpty()
    )
    assert not random_split(bars_df, seed=1).exceptAll(random_split(bars_df)).isEmpty()
