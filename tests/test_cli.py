from datetime import date

import pytest

from barflow.cli import JOBS, build_parser, main
from barflow.ml.registry import ModelRegistry
from barflow.queries.plain_sql import sql_for
from barflow.queries.serving import stream_recent_trails
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import table_path
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"barflow {job}" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    tune_args = build_parser().parse_args(
        "tune-trees --bars b --models m --validate-from 2024-03-01 --depths 2 4".split()
    )
    assert (tune_args.validate_from, tune_args.depths, tune_args.tree_counts) == (
        date(2024, 3, 1),
        [2, 4],
        (20, 100),
    )
    alert_args = build_parser().parse_args(
        "raise-alerts --feed in?batch_limit=2 --output out --threshold 3.5".split()
    )
    assert (alert_args.feed, alert_args.threshold) == (
        FileFeed("in", batch_limit=2),
        3.5,
    )


def test_end_to_end_from_raw_bars_to_saved_model(spark, odd_tables, tmp_path, caplog):
    warehouse_dir, models_dir, result_dir = (
        str(tmp_path / name) for name in ("warehouse", "models", "scored")
    )
    main(
        [
            "build-features",
            "--deliveries",
            table_path(odd_tables, "raw_bars"),
            "--warehouse",
            warehouse_dir,
        ]
    )
    main(
        [
            "retrain-month",
            "--warehouse",
            warehouse_dir,
            "--models",
            models_dir,
            "--trees",
            "2",
            "--result",
            result_dir,
        ]
    )
    saved_model = ModelRegistry(spark, models_dir).read().first()
    assert saved_model.trees == 2
    assert f"held-out RMSE {saved_model.rmse}" in caplog.text
    assert spark.read.parquet(result_dir).select("rmse").distinct().collect() == [
        (saved_model.rmse,)
    ]


def test_query_prints_first_rows(spark, odd_tables, capsys):
    main(["query", "--name", "latest_points", "--tables", odd_tables])
    assert "real_close" in capsys.readouterr().out


def test_dashboard_reads_streaming_job_output(spark, odd_tables, tmp_path):
    main(
        [
            "upsert-series",
            "--feed",
            table_path(odd_tables, "series_puts"),
            "--output",
            str(tmp_path),
        ]
    )
    main(
        [
            "read-dashboard",
            "--output",
            str(tmp_path),
            "--result",
            str(tmp_path / "shown"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shown")),
        run_sql(sql_for(stream_recent_trails), odd_tables),
    )
