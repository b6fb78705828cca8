"""Queries for the feature warehouse and other model inputs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import new_scratch_path
from barflow.functions.arrays import array_to_columns
from barflow.ml.splits import random_split, time_split
from barflow.operators import features
from barflow.operators.cleaning import deduplicate_bars
from barflow.operators.sketches import compute_feature_bins
from barflow.operators.ticks import materialize_ticks
from barflow.plans import warehouse
from barflow.plans.flows import run_daily_batch
from barflow.schemas import FEATURE_COLUMNS, LABEL_COLUMN, LOOKBACK
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import load_table, read_messages, table_path

BACKFILL_DAYS = date(2023, 12, 9), date(2024, 3, 10)
REFRESH_FROM = datetime(2024, 3, 1, 12)


def daily_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the warehouse from delivered bars, computing four features and the next close per bar within each day."""
    run_dir = new_scratch_path(spark, "daily-features")
    return warehouse.build_features(
        spark,
        table_path(sf_dir, "raw_bars"),
        f"{run_dir}/warehouse",
        f"{run_dir}/keyed",
    ).read()


def newest_lake_day_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the features that the nightly job computes from each symbol's latest lake file."""
    run_dir = new_scratch_path(spark, "nightly")
    lake = table_path(sf_dir, "lake_lines")
    return warehouse.process_lake_day(
        spark, lake, f"{run_dir}/warehouse", f"{run_dir}/keyed"
    ).read()


def backfill_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the `BACKFILL_DAYS` range from the lake in one job and return the warehouse rows."""
    run_dir = new_scratch_path(spark, "backfill")
    lake = table_path(sf_dir, "lake_lines")
    return warehouse.backfill_features(
        spark, lake, f"{run_dir}/warehouse", *BACKFILL_DAYS, f"{run_dir}/keyed"
    ).read()


def daily_batch_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline (envelopes to lake and raw table, then lake to features) and return the warehouse rows."""
    run_dir = new_scratch_path(spark, "daily-run")
    feed = FileFeed(table_path(sf_dir, "bar_envelopes"))
    return run_daily_batch(
        spark,
        feed,
        f"{run_dir}/lake",
        f"{run_dir}/raw",
        f"{run_dir}/warehouse",
        f"{run_dir}/keyed",
        run_dir,
    ).read()


def refresh_late_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the warehouse as of `REFRESH_FROM`, refresh it, and flag rows of recomputed symbol-days as `refreshed`."""
    deliveries = table_path(sf_dir, "raw_bars")
    warehouse_path = new_scratch_path(spark, "warehouse")
    table = warehouse.build_features(
        spark, deliveries, warehouse_path, landed_before=REFRESH_FROM
    )
    refreshed_days = warehouse.refresh_features(
        spark, deliveries, warehouse_path, since=REFRESH_FROM
    )
    flagged = table.read().join(
        refreshed_days.withColumn("refreshed", F.lit(True)), ["symbol", "day"], "left"
    )
    return flagged.fillna({"refreshed": False})


def continuous_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four features over time-based windows with no midnight reset, labelled exactly one minute ahead."""
    return features.continuous_features(
        deduplicate_bars(load_table(spark, sf_dir, "raw_bars"))
    )


def lookback_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live model's inputs for every delivered bar: the last 32 closes, labelled with the next close."""
    windows = features.lookback_windows(
        deduplicate_bars(load_table(spark, sf_dir, "raw_bars"))
    )
    return windows.select(
        "symbol", "ts", *array_to_columns("closes", LOOKBACK), LABEL_COLUMN
    )


def tick_feature_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each live tick to the batch features available at its timestamp (as-of join)."""
    ticks = materialize_ticks(read_messages(spark, table_path(sf_dir, "tick_messages")))
    return features.join_features_as_of(ticks, load_table(spark, sf_dir, "stored_bars"))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the examples with an 80/20 train/test split that is reproducible on any cluster."""
    return random_split(_load_examples(spark, sf_dir)).select(
        "symbol", "ts", *FEATURE_COLUMNS, LABEL_COLUMN, "split"
    )


def time_split_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the examples 80/20 by time so that no label from the test period leaks into training."""
    return time_split(_load_examples(spark, sf_dir)).select(
        "symbol", "ts", *FEATURE_COLUMNS, LABEL_COLUMN, "label_ts", "split"
    )


def label_horizon_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often the next-bar label's horizon differs from the one-minute forecast horizon."""
    return features.label_horizons(_load_examples(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each month's feature drift from the previous month, on which the serving model was trained."""
    return features.feature_drift(_load_examples(spark, sf_dir))


def approx_feature_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles that divide each feature into 32 equal-frequency bins."""
    return compute_feature_bins(_load_examples(spark, sf_dir))


def _load_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.feature_rows(load_table(spark, sf_dir, "stored_bars"))
