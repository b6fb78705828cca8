"""Tests for gradient-boosted tree fitting, scoring, and the held-out accuracy of training jobs."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from barflow.ml import per_key
from barflow.ml.binning import bin_examples
from barflow.ml.boosting import (
    BoostingParams,
    truncate_ensembles,
    fit_trees,
    fit_trees_on_cluster,
)
from barflow.ml.registry import POOLED, ModelRegistry
from barflow.ml.scoring import with_predictions
from barflow.ml.splits import random_split
from barflow.operators.features import feature_rows
from barflow.plans import training
from barflow.plans.backtest import score_ticks
from barflow.plans.warehouse import build_features
from barflow.queries import live, models
from barflow.queries.features import tick_feature_lookup
from barflow.queries.plain_sql import sql_for
from barflow.schemas import BAR_SCHEMA, FEATURE_COLUMNS, LABEL_COLUMN
from barflow.sources.tables import load_table, table_path
from tests.compare import assert_same_rows, sql_to_pandas, run_sql
from tests.made_up import START, flat_bar, minute, random_model, write_table

FAST_BOOSTING = BoostingParams(trees=5, max_depth=3)
EXAMPLES_SQL = "WITH {{stored_days}}, {{examples}} SELECT *, date_trunc('month', ts)::DATE AS month FROM examples"
EXAMPLE_SCHEMA = f"id int, scope string, x array<double>, {LABEL_COLUMN} double"


def walk_trees(model, feature_values: list[float]) -> float:
    """Compute a saved model's prediction by traversing each tree node by node."""
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    prediction = model.base_score
    for node in (root for root in model.nodes if root.node_no == 0):
        while node.feature is not None:
            scaled_value = (
                feature_values[node.feature] - model.centers[node.feature]
            ) / model.scales[node.feature]
            node = nodes[
                node.tree_no,
                node.below if scaled_value < node.threshold else node.above,
            ]
        prediction += node.leaf
    return prediction


def absolute_errors(predictions: pd.DataFrame) -> pd.Series:
    return (predictions["prediction"] - predictions[LABEL_COLUMN]).abs()


def rms(values: pd.Series) -> float:
    return float(np.sqrt((values**2).mean()))


def parts(predictions: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    assert np.isfinite(predictions["prediction"]).all()
    return (
        predictions[predictions["split"] == "train"],
        predictions[predictions["split"] == "test"],
    )


def assert_good_monthly_model(predictions: pd.DataFrame) -> None:
    _, test = parts(predictions)
    assert predictions["rmse"].unique() == pytest.approx([rms(absolute_errors(test))])
    assert 0.15 <= len(test) / len(predictions) <= 0.25
    assert rms(absolute_errors(test)) < test[LABEL_COLUMN].std() / 2


@pytest.fixture(scope="module")
def grid_examples(spark):
    """Return examples with low-cardinality features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (1500, 3)).astype(float)
    labels = x[:, 0] ** 2 + 3 * np.sin(x[:, 1]) * x[:, 0] + rng.normal(size=len(x))
    return spark.createDataFrame(
        list(zip(range(len(x)), [POOLED] * len(x), x.tolist(), labels.tolist())),
        EXAMPLE_SCHEMA,
    )


@pytest.mark.parametrize("shared_cuts", [False, True], ids=["own cuts", "shared cuts"])
@pytest.mark.parametrize("fit", [fit_trees, fit_trees_on_cluster])
def test_fit_on_binned_data_matches_mllib_on_raw_rows(grid_examples, fit, shared_cuts):
    vectors_df = grid_examples.withColumn("features", array_to_vector("x"))
    mllib_model = GBTRegressor(
        labelCol=LABEL_COLUMN,
        maxIter=FAST_BOOSTING.trees,
        maxDepth=FAST_BOOSTING.max_depth,
    ).fit(vectors_df)
    expected_df = mllib_model.transform(vectors_df).select("id", "prediction")
    models_df = fit(
        bin_examples(grid_examples, 3, shared_cuts=shared_cuts), FAST_BOOSTING
    )
    assert_same_rows(
        with_predictions(grid_examples, models_df).select("id", "prediction"),
        expected_df,
    )
    strong_importance, weak_importance, noise_importance = models_df.first().importances
    assert strong_importance > weak_importance > 0.01 > noise_importance


def test_fit_trees_rejects_grid_too_large_for_one_task_even_if_sparse(grid_examples):
    with pytest.raises(ValueError, match="3 features with 256 bins"):
        fit_trees(bin_examples(grid_examples, 3, bins=256), FAST_BOOSTING)


def test_truncated_ensemble_matches_fit_with_fewer_trees(grid_examples):
    models_df = fit_trees(
        bin_examples(grid_examples, 3), BoostingParams(trees=3), BoostingParams(trees=8)
    )
    first_model, second_model = (
        truncate_ensembles(models_df, 3).select("nodes", "trees").collect()
    )
    assert first_model == second_model


def test_constant_label_produces_no_splits(grid_examples):
    examples_df = grid_examples.withColumn(LABEL_COLUMN, F.lit(0.1))
    models_df = fit_trees(bin_examples(examples_df, 3), FAST_BOOSTING)
    assert models_df.first().importances == [0, 0, 0]
    assert with_predictions(examples_df, models_df).toPandas()[
        "prediction"
    ].unique() == pytest.approx([0.1])


@pytest.mark.parametrize(
    "broadcast_bytes", [per_key.BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_each_row_is_scored_by_matching_model(
    spark, tmp_path, tiny_blocks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(per_key, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    write_table(
        tmp_path,
        "forecast_models",
        [random_model(rng, model_id, START) for model_id in range(8)],
    )
    models_df = load_table(spark, str(tmp_path), "forecast_models")
    models_by_id = {model.model_id: model for model in models_df.collect()}
    windows = [[rng.randrange(380, 420) / 4 for _ in range(32)] for _ in range(40)] + [
        None
    ]
    rows = [
        (n, rng.choice([0, 0, 0, 0, 1, 2, 5, 99, None]), rng.choice(windows))
        for n in range(400)
    ]
    input_df = spark.createDataFrame(rows, "id int, model_id bigint, x array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        scored_rows = (
            with_predictions(input_df, models_df, "model_id").orderBy("id").collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        (
            walk_trees(models_by_id[model_id], x)
            if x and model_id in models_by_id
            else None
        )
        for _, model_id, x in rows
    ]
    assert [row.prediction for row in scored_rows] == pytest.approx(expected, abs=1e-10)


def test_multi_step_forecast_is_autoregressive(spark, odd_tables):
    model = (
        load_table(spark, odd_tables, "forecast_models")
        .orderBy(F.desc("model_id"))
        .first()
    )
    sql = "WITH {{bar_windows}} SELECT * FROM bar_windows QUALIFY ts = max(ts) OVER (PARTITION BY symbol, ts::DATE)"
    expected = {}
    for origin in sql_to_pandas(sql, odd_tables).itertuples():
        closes = list(origin.closes)
        for step in range(1, 16):
            closes.append(walk_trees(model, closes[-32:]))
            expected[origin.symbol, origin.ts, step, minute(step, origin.ts)] = closes[
                -1
            ]
    rows = models.multi_step_forecast(spark, odd_tables).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row.prediction for row in rows} == pytest.approx(
        expected, rel=1e-12
    )


def test_monthly_retrain_uses_the_latest_month(spark, tables):
    scored_df = models.monthly_retrain(spark, tables)
    predictions = scored_df.toPandas()
    sql = "WITH {{complete_bars}}, {{clean_bars}}, {{examples}} SELECT * FROM examples WHERE ts >= '2024-03-01'"
    assert len(predictions) == len(
        predictions.merge(
            sql_to_pandas(sql, tables), on=["symbol", "ts", LABEL_COLUMN], how="outer"
        )
    )
    test_df = scored_df.where(F.col("split") == "test")
    assert predictions["rmse"][0] == pytest.approx(
        RegressionEvaluator(labelCol=LABEL_COLUMN).evaluate(test_df)
    )
    assert_good_monthly_model(predictions)


def test_retraining_replaces_active_model(spark, odd_tables, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    stored_features = (
        build_features(spark, table_path(odd_tables, "raw_bars"), warehouse_path)
        .read()
        .toPandas()
    )
    training.retrain_month(spark, warehouse_path, registry.path, boosting=FAST_BOOSTING)
    predictions = training.retrain_month(
        spark,
        warehouse_path,
        registry.path,
        2024,
        1,
        BoostingParams(trees=1, max_depth=1),
    ).toPandas()
    assert set(predictions["ts"].dt.strftime("%Y-%m")) == {"2024-01"}
    assert registry.in_service().select("model_id", "trees", "rmse").collect() == [
        (2, 1, predictions["rmse"][0])
    ]
    predictions = predictions.merge(stored_features, on=["symbol", "ts"])
    assert (
        registry.load(inputs=4).predict(predictions[list(FEATURE_COLUMNS)].to_numpy())
        == predictions["prediction"]
    ).all()


def test_first_example_of_month_is_always_in_training_set(spark, tmp_path):
    candidates_df = spark.createDataFrame(
        [flat_bar("A", minute(n), 1.0) for n in range(1, 60)], BAR_SCHEMA
    )
    split_by_ts = dict(random_split(candidates_df).select("ts", "split").collect())
    first_test_ts = min(ts for ts, split in split_by_ts.items() if split == "test")
    for example_count in (1, 30):
        rows = [
            flat_bar("A", minute(n, first_test_ts), 1.0 + n, START)
            for n in range(-1, example_count + 1)
        ]
        build_features(
            spark, write_table(tmp_path, "raw_bars", rows), f"{tmp_path}/warehouse"
        )
        scored_rows = training.retrain_month(
            spark, f"{tmp_path}/warehouse", f"{tmp_path}/models", boosting=FAST_BOOSTING
        ).collect()
        assert {row.ts: row.split for row in scored_rows} == {
            ts: split_by_ts[ts] for _, ts, *_ in rows[1:-1]
        } | {first_test_ts: "train"}


def test_training_from_csv_loads_latest_month_losslessly(spark, tables):
    scored_df = models.retrain_from_csv_warehouse(spark, tables)
    examples_df = feature_rows(load_table(spark, tables, "stored_bars")).where(
        "day >= '2024-03-01'"
    )
    columns = ["symbol", "ts", *FEATURE_COLUMNS, LABEL_COLUMN]
    assert_same_rows(scored_df.select(columns), examples_df.select(columns), exact=True)
    assert_good_monthly_model(scored_df.toPandas())


def test_training_from_csv_orders_months_chronologically_and_resolves_columns_by_name(
    spark, tmp_path
):
    header = "future_close,volatility,moving_avg,timestamp,price_change,price_avg\n"
    for month, body in {
        9: "9,0,1,2024-09-01 00:00:00,2,3\n",
        10: "5,0,1,2024-10-01 00:00:00,2,3\n",
        11: "",
    }.items():
        (tmp_path / f"csv/A/2024/{month}").mkdir(parents=True)
        (tmp_path / f"csv/A/2024/{month}/data_1.csv").write_text(header + body)
    for month, label in (((), 5.0), ((2024, 9), 9.0)):
        scored_df = training.retrain_from_csv(
            spark,
            f"{tmp_path}/csv",
            f"{tmp_path}/models",
            *month,
            boosting=FAST_BOOSTING,
        )
        assert scored_df.select("x", "split", "prediction", "rmse").collect() == [
            ([3, 2, 1, 0], "train", label, None)
        ]


def test_catchup_retrains_only_months_with_new_data(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    for bar_count in (50, 300):
        rows = [
            flat_bar("A", minute(n), float(n % 7))
            for n in (*range(-20_000, -19_950), *range(bar_count))
        ]
        training.retrain_missed_months(
            spark,
            write_table(tmp_path, "stored_bars", rows),
            registry.path,
            boosting=FAST_BOOSTING,
        )
    models_by_scope = {model.scope: model for model in registry.in_service().collect()}
    assert models_by_scope["month:2023-12-01"].model_id == 1
    assert (
        models_by_scope["month:2024-01-01"].train_rows
        == models_by_scope[POOLED].train_rows
        > 200
    )


def test_catchup_fits_every_month(spark, tables):
    predictions = models.retrain_catchup(spark, tables).toPandas()
    assert (
        predictions.groupby("month").size().to_dict()
        == sql_to_pandas(EXAMPLES_SQL, tables).groupby("month").size().to_dict()
    )
    for _, month_rows in predictions.groupby("month"):
        assert_good_monthly_model(month_rows)


def test_catchup_trains_remaining_months_after_failure(
    spark, odd_tables, tmp_path, fail_once
):
    bars_path = table_path(odd_tables, "stored_bars")
    registry = ModelRegistry(spark, str(tmp_path))
    with fail_once(ModelRegistry, "publish", after=1):
        training.retrain_missed_months(
            spark, bars_path, registry.path, months_per_pass=2, boosting=FAST_BOOSTING
        )
    for _ in range(2):
        training.retrain_missed_months(
            spark, bars_path, registry.path, months_per_pass=2, boosting=FAST_BOOSTING
        )
        saved_models = registry.read().orderBy("model_id", "scope").collect()
        assert [model.model_id for model in saved_models] == [1, 1, 2, 2, 3]
    assert (saved_models[-1].scope, saved_models[-2].scope, saved_models[-1].nodes) == (
        POOLED,
        "month:2024-03-01",
        saved_models[-2].nodes,
    )


def test_per_symbol_models_fit_their_own_price_range(spark, tables, tmp_path):
    examples = sql_to_pandas(EXAMPLES_SQL, tables)
    predictions = training.retrain_per_symbol(
        spark, table_path(tables, "stored_bars"), str(tmp_path)
    ).toPandas()
    example_counts = examples.groupby("symbol").size()
    assert (
        predictions.groupby("symbol").size().to_dict()
        == example_counts[example_counts >= 30].to_dict()
    )
    for _, symbol_rows in predictions.groupby("symbol"):
        train, test = parts(symbol_rows)
        assert symbol_rows["rmse"].unique() == pytest.approx(
            [rms(absolute_errors(test))]
        )
        if len(symbol_rows) >= 300:
            assert (
                absolute_errors(test).median()
                < (test[LABEL_COLUMN] - train[LABEL_COLUMN].mean()).abs().median() / 2
            )
    lowest_priced_symbol = predictions.loc[
        predictions.groupby("symbol")[LABEL_COLUMN].transform("median").idxmin(),
        "symbol",
    ]
    symbol_rows = predictions[predictions["symbol"] == lowest_priced_symbol].merge(
        examples, on=["symbol", "ts"]
    )
    symbol_model = ModelRegistry(spark, str(tmp_path)).load(
        f"symbol:{lowest_priced_symbol}", inputs=4
    )
    assert (
        symbol_model.predict(symbol_rows[list(FEATURE_COLUMNS)].to_numpy())
        == symbol_rows["prediction"]
    ).all()


def test_walk_forward_scores_with_previous_month_model(spark, tables):
    labels_by_month = sql_to_pandas(EXAMPLES_SQL, tables).groupby("month")[LABEL_COLUMN]
    predictions_by_train_month = (
        models.walk_forward_scores(spark, tables).toPandas().groupby("train_month")
    )
    assert predictions_by_train_month.size().to_dict() == dict(
        zip(labels_by_month.groups, labels_by_month.size().iloc[1:])
    )
    for month, rows in predictions_by_train_month:
        assert set(rows["train_rows"]) == {labels_by_month.size()[month]}
        assert (
            absolute_errors(rows).mean(skipna=False)
            < 0.8 * (rows[LABEL_COLUMN] - labels_by_month.mean()[month]).abs().mean()
        )


def test_tuning_saves_candidate_with_lowest_rmse(spark, tables, tmp_path):
    examples = sql_to_pandas(EXAMPLES_SQL, tables)
    is_validation = examples["ts"] >= "2024-03-01"
    predictions = training.tune_trees(
        spark, table_path(tables, "stored_bars"), str(tmp_path), date(2024, 3, 1)
    ).toPandas()
    candidates = predictions.groupby(["rmse", "trees", "max_depth", "best"])
    assert candidates.size().tolist() == [is_validation.sum()] * 4
    assert [key[0] for key, _ in candidates] == pytest.approx(
        [rms(absolute_errors(group)) for _, group in candidates]
    )
    assert [key[3] for key, _ in candidates] == [True, False, False, False]
    (saved_model,) = ModelRegistry(spark, str(tmp_path)).versions().collect()
    assert (saved_model.rmse, saved_model.trees, saved_model.max_depth, True) == min(
        candidates.groups
    )
    assert saved_model.train_rows == (~is_validation).sum()
    assert saved_model.rmse < 0.6 * rms(
        examples[LABEL_COLUMN][is_validation]
        - examples[LABEL_COLUMN][~is_validation].mean()
    )


def test_features_correlated_with_label_have_highest_importance(spark, tables):
    examples = sql_to_pandas(EXAMPLES_SQL, tables)
    feature_stats = (
        models.feature_importance(spark, tables).toPandas().set_index("feature")
    )
    correlations = examples[list(FEATURE_COLUMNS)].corrwith(examples[LABEL_COLUMN])
    assert feature_stats["label_correlation"].to_dict() == pytest.approx(
        correlations.to_dict()
    )
    assert set(feature_stats["examples"]) == {len(examples)}
    assert feature_stats["importance"].min() >= 0 and feature_stats[
        "importance"
    ].sum() == pytest.approx(1)
    assert feature_stats["importance"][["price_avg", "moving_avg"]].sum() > 0.9


def test_lookback_model_outperforms_mean_baseline_on_held_out_data(spark, tables):
    train, test = parts(models.train_lookback_model(spark, tables).toPandas())
    bar_counts = sql_to_pandas(
        "SELECT count(*) AS bars FROM stored_bars GROUP BY symbol", tables
    )["bars"]
    assert len(train) + len(test) == (bar_counts - 32).clip(lower=0).sum()
    for rows, max_error_ratio in ((train, 0.2), (test, 0.6)):
        assert (
            absolute_errors(rows).mean()
            < max_error_ratio
            * (rows[LABEL_COLUMN] - train[LABEL_COLUMN].mean()).abs().mean()
        )


def test_held_out_bars_do_not_leak_into_lookback_training(spark, tmp_path):
    def fit_model(held_out_price: float):
        run_dir = tmp_path / str(held_out_price)
        rows = [
            flat_bar("A", minute(n), held_out_price if n >= 0 else float(n % 13))
            for n in range(-200, 50)
        ]
        bars_path = write_table(run_dir, "stored_bars", rows)
        training.train_lookback_model(
            spark, bars_path, str(run_dir / "models"), START.date(), FAST_BOOSTING
        )
        return (
            ModelRegistry(spark, str(run_dir / "models"))
            .read()
            .select("centers", "scales", "nodes")
            .collect()
        )

    assert fit_model(5.0) == fit_model(5000.0)


def test_retrained_model_predictions_track_live_prices(spark, tables):
    predictions = live.retrain_and_serve(spark, tables).toPandas()
    sql = "WITH {{decoded_messages}}, {{ticks}}, {{tick_windows}} SELECT seq FROM tick_windows WHERE len(closes) = 32"
    assert sorted(predictions["seq"]) == sorted(sql_to_pandas(sql, tables)["seq"])
    assert np.isfinite(predictions["prediction"]).all()
    assert (
        rms(predictions["prediction"] - predictions["close"])
        < predictions["close"].std() / 3
    )


def test_tick_scoring_uses_previous_month_model_and_latest_completed_bar(
    spark, odd_tables, tmp_path
):
    bars_path = table_path(odd_tables, "stored_bars")
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    models_by_scope = {
        model.scope: model
        for model in training.fit_monthly_models(
            spark, bars_path, registry.path, FAST_BOOSTING
        ).collect()
    }
    expected = {}
    for tick in run_sql(sql_for(tick_feature_lookup), odd_tables).to_pylist():
        model = models_by_scope.get(f"month:{pd.Period(tick['ts'], 'M') - 1}-01")
        feature_values = [tick[name] for name in FEATURE_COLUMNS]
        expected[tick["seq"]] = (
            walk_trees(model, feature_values)
            if model and None not in feature_values
            else None
        )
    scored_df = score_ticks(
        spark,
        table_path(odd_tables, "tick_messages"),
        bars_path,
        registry.path,
        str(tmp_path / "out"),
    )
    assert dict(scored_df.select("seq", "prediction").collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_monthly_model_predictions_track_live_prices(spark, tables):
    predictions = models.score_ticks_by_month(spark, tables).toPandas()
    ticks = run_sql(sql_for(tick_feature_lookup), tables).to_pandas()
    eligible_ticks = ticks[(ticks["ts"] >= "2024-01-01") & ticks["volatility"].notna()]
    scored_ticks = predictions.dropna(subset="prediction")
    assert (len(predictions), sorted(scored_ticks["seq"])) == (
        len(ticks),
        sorted(eligible_ticks["seq"]),
    )
    assert (
        rms(scored_ticks["prediction"] - scored_ticks["close"])
        < scored_ticks["close"].std() / 2
    )
