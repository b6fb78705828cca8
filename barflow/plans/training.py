"""Train, evaluate and publish gradient-boosted models that predict the next close."""

import calendar
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import timestamp_ntz_literal, month_of
from barflow.ml.binning import bin_examples
from barflow.ml.boosting import (
    BoostingParams,
    truncate_ensembles,
    fit_trees,
    fit_trees_on_cluster,
)
from barflow.ml.registry import (
    POOLED,
    ModelRegistry,
    month_of_scope,
    month_scope,
    pooled_scope,
    symbol_scope,
)
from barflow.ml.scoring import with_predictions
from barflow.ml.splits import TEST, TRAIN, random_split, assign_first_example_to_train
from barflow.operators.cleaning import content_digest
from barflow.operators.evaluation import root_mean_square
from barflow.operators.features import feature_rows, lookback_windows
from barflow.operators.lake import parse_lines
from barflow.plans.warehouse import open_warehouse
from barflow.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from barflow.sources.batch_log import BatchLog, keep_latest_version
from barflow.sources.csv_lake import CsvLake
from barflow.sources.day_table import collect_distinct_days
from barflow.sources.tables import read_parquet

log = logging.getLogger(__name__)

DEFAULT_BOOSTING = BoostingParams()
MAX_LOGGED_ROWS = 50  # Full reports are available in the saved tables


def retrain_month(
    spark: SparkSession,
    warehouse: str,
    models: str,
    year: int | None = None,
    month: int | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Retrain the next-close model on one month of warehouse data (the latest by default) and deploy it."""
    table, target_month = open_warehouse(spark, warehouse), _month_start(year, month)
    target_month = target_month or next(
        (day for day in reversed(table.days()) if not table.read([day]).isEmpty()),
        date.min,
    )
    partitions = (
        table.read([day])
        for day in sorted(set(table.days()).intersection(_days_in_month(target_month)))
    )
    first_partition = next(
        (df for df in partitions if not df.isEmpty()), table.read([])
    )
    return _retrain(
        table.read_month(target_month.year, target_month.month),
        first_partition,
        ModelRegistry(spark, models),
        boosting,
    )


def retrain_from_csv(
    spark: SparkSession,
    warehouse: str,
    models: str,
    year: int | None = None,
    month: int | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Retrain the next-close model on one month of daily warehouse CSV files, by default the latest with examples.

    Only that month's files are read. Columns are matched by header, and rows with missing values are dropped.
    """
    source = CsvLake(spark, warehouse)
    target_month = _month_start(year, month)
    columns = (*FEATURE_COLUMNS, LABEL_COLUMN)
    months = (
        [target_month]
        if target_month
        else sorted(
            {day.replace(day=1) for day in collect_distinct_days(source.files())},
            reverse=True,
        )
    )
    for month_start in months or [date.min]:
        lines = parse_lines(
            source.lines(_days_in_month(month_start)), ("close", *columns)
        ).dropna(subset=["ts", *columns])
        features = materialize(lines.select("symbol", "ts", "close", *columns))
        if not features.isEmpty():
            break
    return _retrain(features, features, ModelRegistry(spark, models), boosting)


def retrain_missed_months(
    spark: SparkSession,
    bars: str,
    models: str,
    months_per_pass: int = 12,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a model for every month that has none or whose examples have changed, and deploy the latest.

    Each pass trains its months in parallel and saves the models, so a rerun resumes with the remaining months.
    """
    registry = ModelRegistry(spark, models)
    examples = materialize(
        random_split(assemble_examples(_load_features(spark, bars), month_scope()))
    )
    digests = dict(
        examples.groupBy("scope")
        .agg(content_digest("symbol", "ts", "x", LABEL_COLUMN))
        .collect()
    )
    months = sorted(digests)
    saved_digests = dict(
        registry.in_service()
        .filter(F.col("scope").isin(months))
        .select("scope", "examples_digest")
        .collect()
    )
    stale_months = [
        month for month in months if saved_digests.get(month) != digests[month]
    ]
    for start in range(0, len(stale_months), months_per_pass):
        batch = examples.filter(
            F.col("scope").isin(stale_months[start : start + months_per_pass])
        )
        digest = F.map_from_arrays(F.lit(list(digests)), F.lit(list(digests.values())))[
            F.col("scope")
        ]
        _evaluate_and_publish(
            _fit(_filter_split(batch, TRAIN), boosting).withColumn(
                "examples_digest", digest
            ),
            batch,
            registry,
        )
    monthly_models = registry.in_service().filter(F.col("scope").isin(months))
    latest_model = monthly_models.orderBy(F.desc("scope")).limit(1)
    serving_model = registry.in_service().filter(F.col("scope") == POOLED)
    if not latest_model.join(serving_model, "nodes", "left_anti").isEmpty():
        registry.publish(latest_model.withColumn("scope", F.lit(POOLED)))
    return _score_examples(examples, monthly_models, "rmse")


def retrain_per_symbol(
    spark: SparkSession,
    bars: str,
    models: str,
    least_examples: int = 30,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a model for each symbol with enough examples, on its own price range, under scope "symbol:<symbol>"."""
    examples = materialize(
        random_split(assemble_examples(_load_features(spark, bars), symbol_scope()))
    )
    eligible_scopes = (
        examples.groupBy("scope").count().filter(F.col("count") >= least_examples)
    )
    fitted = _fit(_filter_split(examples, TRAIN), boosting, scopes=eligible_scopes)
    return _score_examples(
        examples,
        _evaluate_and_publish(fitted, examples, ModelRegistry(spark, models)),
        "rmse",
        how="inner",
    )


def fit_monthly_models(
    spark: SparkSession,
    bars: str,
    models: str,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train and save a model for each month on all of its examples, and return the saved models."""
    examples = materialize(
        assemble_examples(_load_features(spark, bars), month_scope())
    )
    return ModelRegistry(spark, models).publish(_fit(examples, boosting))


def walk_forward(
    spark: SparkSession,
    bars: str,
    models: str,
    report: str,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score each month with the previous month's model, and write model and no-change baseline RMSE to `report`."""
    saved_models = fit_monthly_models(spark, bars, models, boosting)
    test_examples = assemble_examples(
        _load_features(spark, bars), month_scope(months_back=1)
    )
    scored = materialize(
        _score_examples(test_examples, saved_models, "train_rows", how="inner")
    )
    naive_rmse = root_mean_square(F.col("close") - F.col(LABEL_COLUMN)).alias(
        "naive_rmse"
    )
    metrics = scored.groupBy(month_of("ts").alias("month")).agg(_rmse(), naive_rmse)
    schema = "month date, rmse double, naive_rmse double, version bigint"
    saved_metrics = BatchLog(
        spark, report, schema, keep_latest_version("month")
    ).add_changes(metrics)
    monthly_metrics = saved_metrics.select("month", "rmse", "naive_rmse").orderBy(
        "month"
    )
    _log_rows("Month %s: RMSE %s, against %s for assuming no change", monthly_metrics)
    return scored.withColumn("train_month", month_of_scope())


def tune_trees(
    spark: SparkSession,
    bars: str,
    models: str,
    validate_from: date,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (20, 100),
) -> DataFrame:
    """Grid search over depth and tree count, and publish the model with the lowest RMSE from `validate_from` onward.

    Only one fit per depth is needed, since smaller ensembles are prefixes of the largest one.
    """
    examples = materialize(
        assemble_examples(_load_features(spark, bars), pooled_scope())
    )
    is_validation = F.col("ts") >= timestamp_ntz_literal(validate_from)
    params_per_depth = (
        replace(DEFAULT_BOOSTING, trees=max(tree_counts), max_depth=depth)
        for depth in depths
    )
    fitted = fit_trees(
        bin_examples(examples.filter(~is_validation), len(FEATURE_COLUMNS)),
        *params_per_depth
    )
    candidates = reduce(
        DataFrame.unionByName,
        (truncate_ensembles(fitted, num_trees) for num_trees in tree_counts),
    )

    candidate_name = F.format_string("%d trees of depth %d", "trees", "max_depth")
    trials = examples.filter(is_validation).withColumn(
        "max_depth", F.explode(F.lit(list(depths)))
    )
    trials = trials.withColumn("trees", F.explode(F.lit(list(tree_counts)))).withColumn(
        "scope", candidate_name
    )
    scored = materialize(
        with_predictions(trials, candidates.withColumn("scope", candidate_name)).drop(
            "x"
        )
    )
    scored = scored.filter(F.col("prediction").isNotNull())
    metrics = materialize(scored.groupBy("trees", "max_depth", "scope").agg(_rmse()))
    best = metrics.orderBy("rmse", "trees", "max_depth").first()
    if best is None:
        return scored.withColumns(
            {"rmse": F.lit(None).cast("double"), "best": F.lit(False)}
        )
    log.info("Best candidate: %s, with RMSE %s", best.scope, best.rmse)
    ModelRegistry(spark, models).publish(
        candidates.filter(candidate_name == best.scope).withColumn(
            "rmse", F.lit(best.rmse)
        )
    )
    candidate_metrics = metrics.select(
        "scope", "rmse", (F.col("scope") == best.scope).alias("best")
    )
    return scored.join(F.broadcast(candidate_metrics), "scope")


def train_lookback_model(
    spark: SparkSession,
    bars: str,
    models: str,
    test_from: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit the live job's scaler and trees on lookback windows, holding out those labelled on or after `test_from`.

    Training is always distributed and uses all training rows, regardless of dataset size.
    """
    is_test = (
        F.col("label_ts") >= timestamp_ntz_literal(test_from)
        if test_from
        else F.lit(False)
    )
    windows = lookback_windows(read_parquet(spark, bars, schemas.BAR_SCHEMA)).filter(
        F.col(LABEL_COLUMN).isNotNull()
    )
    # Windows are 32 times the size of the input bars, so recompute them on each pass instead of materializing them.
    examples = windows.withColumnRenamed("closes", "x").withColumns(
        {"scope": pooled_scope(), "split": F.when(is_test, TEST).otherwise(TRAIN)}
    )
    binned = bin_examples(
        _filter_split(examples, TRAIN),
        schemas.LOOKBACK,
        boosting.bins,
        shared_cuts=True,
    )
    fitted = fit_trees_on_cluster(binned, boosting)
    scored = with_predictions(examples, fitted).drop("x")
    scored = materialize(scored) if test_from else scored
    _publish(fitted, _filter_split(scored, TEST), ModelRegistry(spark, models))
    return scored


def feature_importance(
    features: DataFrame, boosting: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Return each feature's gain importance (share of squared error reduction) and its correlation with the label."""
    examples = materialize(assemble_examples(features, pooled_scope()))

    def correlate_with_label(feature: Column) -> Column:
        has_variance = (F.min(feature) < F.max(feature)) & (
            F.min(LABEL_COLUMN) < F.max(LABEL_COLUMN)
        )
        return F.when(
            has_variance,
            F.try_divide(
                F.covar_pop(feature, LABEL_COLUMN),
                F.stddev_pop(feature) * F.stddev_pop(LABEL_COLUMN),
            ),
        )

    correlations = F.array(
        *(
            correlate_with_label(F.col("x")[index])
            for index in range(len(FEATURE_COLUMNS))
        )
    )
    model = _fit(examples, boosting).select("importances").first()
    summary = examples.agg(
        F.count("*").alias("examples"),
        F.lit(list(FEATURE_COLUMNS)).alias("feature"),
        F.lit(model.importances if model else [0.0] * len(FEATURE_COLUMNS)).alias(
            "importance"
        ),
        correlations.alias("label_correlation"),
    )
    feature_stats = summary.select(
        "examples", F.inline(F.arrays_zip("feature", "importance", "label_correlation"))
    )
    return feature_stats.select(
        "feature", "examples", "importance", "label_correlation"
    )


def assemble_examples(features: DataFrame, scope: Column) -> DataFrame:
    """Convert feature rows to examples with the four features as vector `x`, the label, and the model `scope`."""
    return features.select(
        "symbol",
        "ts",
        "close",
        F.array(*FEATURE_COLUMNS).alias("x"),
        LABEL_COLUMN,
        scope.alias("scope"),
    )


def _retrain(
    features: DataFrame,
    earliest_rows: DataFrame,
    registry: ModelRegistry,
    boosting: BoostingParams,
) -> DataFrame:
    """Retrain and publish a model in three passes over one month of data: bin edges, bin counts and predictions."""
    examples = assign_first_example_to_train(
        random_split(assemble_examples(features, pooled_scope())), earliest_rows
    )
    fitted = _fit(_filter_split(examples, TRAIN), boosting)
    scored = materialize(with_predictions(examples, fitted))
    metrics = (
        _publish(fitted, _filter_split(scored, TEST), registry).select("rmse").first()
    )
    return scored.withColumn("rmse", F.lit(metrics and metrics.rmse).cast("double"))


def _fit(
    examples: DataFrame, boosting: BoostingParams, scopes: DataFrame | None = None
) -> DataFrame:
    return fit_trees(
        bin_examples(examples, len(FEATURE_COLUMNS), boosting.bins, scopes), boosting
    )


def _evaluate_and_publish(
    fitted: DataFrame, examples: DataFrame, registry: ModelRegistry
) -> DataFrame:
    return _publish(
        fitted, with_predictions(_filter_split(examples, TEST), fitted), registry
    )


def _publish(
    fitted: DataFrame, test_predictions: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Publish models with their RMSE on `test_predictions`. No quality threshold is applied."""
    saved_models = registry.publish(
        fitted.join(test_predictions.groupBy("scope").agg(_rmse()), "scope", "left")
    )
    report = saved_models.select("model_id", "scope", "train_rows", "rmse").orderBy(
        "scope"
    )
    _log_rows("Saved model %s for %s, fitted on %s rows: held-out RMSE %s", report)
    return saved_models


def _log_rows(template: str, df: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        for row in df.take(MAX_LOGGED_ROWS):
            log.info(template, *row)


def _score_examples(
    examples: DataFrame,
    saved_models: DataFrame,
    metadata_column: str,
    how: str = "left",
) -> DataFrame:
    """Add `prediction` and `metadata_column` to each example, using the saved model for its scope."""
    scored = with_predictions(examples, saved_models).drop("x")
    scope_counts = saved_models.select("scope", F.col("train_rows").alias("count"))
    return salted_join(
        scored,
        saved_models.select("scope", metadata_column),
        ["scope"],
        how,
        counts=scope_counts,
    )


def _load_features(spark: SparkSession, bars: str) -> DataFrame:
    return feature_rows(read_parquet(spark, bars, schemas.BAR_SCHEMA))


def _month_start(year: int | None, month: int | None) -> date | None:
    if (year is None) != (month is None):
        raise ValueError("Give both year and month, or neither.")
    return None if year is None else date(year, month, 1)


def _days_in_month(month: date) -> list[date]:
    return [
        month.replace(day=day + 1)
        for day in range(calendar.monthrange(month.year, month.month)[1])
    ]


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def _rmse() -> Column:
    return root_mean_square(F.col("prediction") - F.col(LABEL_COLUMN)).alias("rmse")
