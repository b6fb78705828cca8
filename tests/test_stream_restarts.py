"""Check that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import itertools
import threading
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from barflow import schemas
from barflow.ml.boosting import BoostingParams
from barflow.ml.registry import ModelError, ModelRegistry
from barflow.plans.backtest import fit_lookback_scaler
from barflow.plans.flows import train_and_forecast
from barflow.plans.maintenance import compact_output
from barflow.queries.catalog import all_queries
from barflow.queries.plain_sql import sql_for
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import INPUT_SCHEMAS, table_path
from barflow.streaming import forecast, ingest, lookback, monitors, runner, serving
from tests.compare import assert_same_rows, data_file_mtimes, run_sql
from tests.made_up import (
    START,
    append_feed_file,
    flat_bar,
    minute,
    make_arrow_table,
    tick_message,
    write_rows,
    write_table,
)

QUERIES_BY_FEED = {
    "bar_envelopes": ["ingest_envelopes", "daily_batch_run", "land_envelopes_as_sent"],
    "series_puts": [
        "upsert_series",
        "stream_latest_points",
        "stream_recent_trails",
        "stream_forecast_errors",
    ],
    "tick_messages": [
        *(
            "live_forecast",
            "stream_lookback",
            "stream_drop_late_ticks",
            "stream_model_swap",
            "stream_warm_start",
        ),
        *(
            "stream_price_alerts",
            "stream_dedup_ticks",
            "stream_tick_candles",
            "stream_feed_sessions",
        ),
        *("stream_lag_percentiles", "approx_busiest_symbols", "live_dashboard"),
    ],
}


@pytest.mark.parametrize(
    "table, name",
    [(table, name) for table, names in QUERIES_BY_FEED.items() for name in names],
)
def test_crash_recovery_matches_uninterrupted_run(
    spark, odd_tables, tmp_path, tiny_blocks, monkeypatch, table, name
):
    """Run two micro-batches, crash before the second commits, compact the output, then restart with three more."""
    rows = pq.read_table(table_path(odd_tables, table)).sort_by("seq")
    boundaries = [
        0,
        rows.num_rows // 7,
        rows.num_rows // 2,
        rows.num_rows // 2,
        rows.num_rows - 9,
        rows.num_rows,
    ]
    chunks = [rows[start:end][::-1] for start, end in itertools.pairwise(boundaries)]
    feed_dir = Path(table_path(str(tmp_path), table))
    for other_table in INPUT_SCHEMAS.keys() - {table}:
        Path(table_path(str(tmp_path), other_table)).symlink_to(
            table_path(odd_tables, other_table)
        )
    for chunk in chunks[:2]:
        append_feed_file(feed_dir, chunk)
    original_run_stream = runner.run_stream
    original_open = FileFeed.open
    batch_ids = []

    def run_with_crash_and_restart(stream, feed, output, handle, mode="append"):
        def handle_and_crash_once(batch, batch_id):
            handle(batch, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            original_run_stream(stream, feed, output, handle_and_crash_once, mode)
        compact_output(spark, output)
        for remaining_chunk in chunks[2:]:
            append_feed_file(feed_dir, remaining_chunk)
        original_run_stream(stream, feed, output, handle_and_crash_once, mode)

    monkeypatch.setattr(
        FileFeed,
        "open",
        lambda feed, *args: original_open(FileFeed(feed.path, batch_limit=1), *args),
    )
    for module in (runner, ingest, lookback, monitors, serving):
        monkeypatch.setattr(module, "run_stream", run_with_crash_and_restart)
    query = all_queries()[name]
    result = query(spark, str(tmp_path)).toArrow()
    monkeypatch.undo()
    assert batch_ids == [0, 1, 1, 2, 3, 4]
    assert_same_rows(
        result,
        (
            run_sql(sql_for(query), odd_tables)
            if sql_for(query)
            else query(spark, odd_tables)
        ),
    )


def constant_model(model_id: int, saved_at: datetime, price: float) -> tuple:
    return (
        model_id,
        saved_at,
        [0.0] * 32,
        [1.0] * 32,
        price,
        [(0, 0, None, None, None, None, 0.0)],
    )


def send(base_dir: Path, seqs: range) -> FileFeed:
    """Append one tick per sequence number n, with timestamp minute(n) and close n, and return the feed."""
    append_feed_file(
        base_dir / "feed",
        make_arrow_table(
            [tick_message(n, "A", minute(n), n) for n in seqs], schemas.MESSAGE_SCHEMA
        ),
    )
    return FileFeed(str(base_dir / "feed"))


def test_running_job_loads_new_model_and_preserves_lookback_state(spark, tmp_path):
    models_path = tmp_path / "models"
    output_dir = str(tmp_path / "out")
    write_rows(
        models_path / "1.parquet",
        [constant_model(1, START, 10.0)],
        schemas.SAVED_MODEL_SCHEMA,
    )
    feed = FileFeed(send(tmp_path, range(33)).path, poll_every="200 milliseconds")
    job = threading.Thread(
        target=forecast.forecast_with_newest_model,
        args=(spark, feed, str(models_path), output_dir),
    )
    table = forecast.open_forecasts(spark, output_dir)

    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"out/checkpoint/commits/{batch_id}").exists():
            assert job.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    job.start()
    try:
        wait_for_commit(0)
        write_rows(
            models_path / "2.parquet",
            [constant_model(2, minute(34), 20.0)],
            schemas.SAVED_MODEL_SCHEMA,
        )
        send(tmp_path, range(33, 35))
        wait_for_commit(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join()
    forecasts = [
        (row.seq, row.model_id, row.prediction)
        for row in table.read().orderBy("seq").collect()
    ]
    assert forecasts == [(31, 1, 10.0), (32, 1, 10.0), (33, 1, 10.0), (34, 2, 20.0)]


def test_restart_keeps_original_start_time_and_loads_history_once(spark, tmp_path):
    oldest_close_stump = [
        (0, 0, 0, 1.0, 1, 2, None),
        (0, 1, *[None] * 4, 0.0),
        (0, 2, *[None] * 4, 1.0),
    ]
    models_path = write_table(
        tmp_path,
        "forecast_models",
        [(1, START, [0.0] * 32, [1.0] * 32, 0.0, oldest_close_stump)],
    )
    bars_path = write_table(
        tmp_path,
        "stored_bars",
        [flat_bar("A", minute(n), 0.0) for n in range(-25, 500)],
    )
    output_dir = str(tmp_path / "out")
    forecast.forecast_from_history(
        spark,
        send(tmp_path, range(20)),
        bars_path,
        models_path,
        output_dir,
        start=minute(5),
    )
    table = forecast.forecast_from_history(
        spark,
        send(tmp_path, range(20, 40)),
        bars_path,
        models_path,
        output_dir,
        start=minute(39),
    )
    expected = (
        {5: None} | dict.fromkeys(range(6, 36), 0.0) | dict.fromkeys(range(36, 40), 1.0)
    )
    assert dict(table.read().select("seq", "prediction").collect()) == expected


@pytest.mark.parametrize(
    "job", [forecast.serve_forecasts, forecast.forecast_with_newest_model]
)
def test_job_fails_fast_on_missing_or_incompatible_model(spark, tmp_path, job):
    four_feature_model = (
        1,
        START,
        [0.0] * 4,
        [1.0] * 4,
        *constant_model(1, START, 1.0)[4:],
    )
    for models_path in (
        str(tmp_path / "mistyped"),
        write_table(tmp_path, "forecast_models", [four_feature_model]),
    ):
        with pytest.raises(ModelError):
            job(spark, send(tmp_path, range(40)), models_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_insufficient_training_history_produces_null_forecasts(spark, tmp_path):
    bars_path = write_table(
        tmp_path, "stored_bars", [flat_bar("A", minute(n), 1.0) for n in range(32)]
    )
    table = train_and_forecast(
        spark,
        bars_path,
        send(tmp_path, range(33)),
        f"{tmp_path}/models",
        f"{tmp_path}/out",
    )
    assert dict(table.read().select("seq", "prediction").collect()) == {
        31: None,
        32: None,
    }
    with pytest.raises(ModelError, match="holds no model"):
        ModelRegistry(spark, f"{tmp_path}/models").load()


def test_micro_batch_does_not_rewrite_idle_state_or_read_served_history(
    spark, tmp_path
):
    models_path = write_table(
        tmp_path, "forecast_models", [constant_model(1, START, 7.0)]
    )
    output_dir = tmp_path / "out"
    idle_symbol_ticks = [
        tick_message(-n, f"idle {n}", START, 1.0) for n in range(1, 50)
    ]
    append_feed_file(
        tmp_path / "feed", make_arrow_table(idle_symbol_ticks, schemas.MESSAGE_SCHEMA)
    )
    forecast.serve_forecasts(
        spark, send(tmp_path, range(31)), models_path, str(output_dir)
    )
    state_mtimes = data_file_mtimes(output_dir / "last_ticks")
    for path in output_dir.glob("series/**/*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    forecast.serve_forecasts(
        spark, send(tmp_path, range(31, 32)), models_path, str(output_dir)
    )
    assert state_mtimes.items() <= data_file_mtimes(output_dir / "last_ticks").items()
    assert lookback.open_state(spark, str(output_dir)).read_batch(2).select(
        "symbol", "close"
    ).collect() == [("A", 31)]
    latest = serving.read_dashboard(spark, str(output_dir), points=1).filter(
        "symbol = 'A'"
    )
    assert sorted(latest.collect()) == [
        ("pred", "A", 1, minute(32), 7),
        ("real", "A", 1, minute(31), 31),
    ]


def test_restart_does_not_retrain_model(spark, tmp_path):
    bars_path = write_table(
        tmp_path, "stored_bars", [flat_bar("A", minute(n), float(n)) for n in range(80)]
    )
    models_path = str(tmp_path / "models")
    output_dir = str(tmp_path / "out")
    for seqs in (range(20), range(20, 40)):
        table = train_and_forecast(
            spark,
            bars_path,
            send(tmp_path, seqs),
            models_path,
            output_dir,
            BoostingParams(trees=10),
        )
    assert ModelRegistry(spark, models_path).read().count() == 1
    forecasts = dict(table.read().select("seq", "prediction").collect())
    assert forecasts == pytest.approx({n: n + 1 for n in range(31, 40)}, abs=1)


def test_external_model_scores_with_fitted_scaler(spark, tmp_path):
    class LastValueModel:
        def predict(self, scaled):
            return scaled[:, -1:]

    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(LastValueModel()))
    bars_path = write_table(
        tmp_path, "stored_bars", [flat_bar("A", minute(n), float(n)) for n in range(36)]
    )
    fit_lookback_scaler(spark, bars_path, str(tmp_path), min_max=True)
    table = forecast.forecast_with_external_model(
        spark,
        send(tmp_path, range(34)),
        f"{tmp_path}/model.pkl",
        f"{tmp_path}/out",
        f"{tmp_path}/scaler.pkl",
    )
    assert dict(table.read().select("seq", "prediction").collect()) == {
        31: 0.0,
        32: 0.25,
        33: 0.5,
    }
