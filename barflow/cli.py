"""Command line: `python -m barflow <job> --<parameter> <value> ...`. Options mirror the job functions' parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from barflow.ml.boosting import BoostingParams
from barflow.plans import (
    backtest,
    definitions,
    flows,
    lake,
    loading,
    maintenance,
    publishing,
    training,
    warehouse,
)
from barflow.queries.catalog import run_query
from barflow.session import build_session
from barflow.sources.feeds import FileFeed, KafkaTopic, parse_feed
from barflow.streaming import forecast, ingest, monitors, serving

JOBS: dict[str, Callable] = {
    "daily-batch": flows.run_daily_batch,
    "ingest-envelopes": ingest.ingest_envelopes,
    "land-as-sent": ingest.land_as_sent,
    "define-tables": definitions.define_tables,
    "deliver-csv": loading.deliver_csv,
    "import-bars": loading.import_bars,
    "append-bars": loading.append_bars,
    "merge-corrections": loading.merge_corrections,
    "land-deliveries": loading.land_deliveries,
    "build-features": warehouse.build_features,
    "refresh-features": warehouse.refresh_features,
    "process-lake-day": warehouse.process_lake_day,
    "backfill-features": warehouse.backfill_features,
    "export-lake": lake.export_lake,
    "export-warehouse": lake.export_warehouse,
    "scan-lake": lake.scan_lake,
    "compact-lake": lake.compact_lake,
    "publish-envelopes": publishing.publish_envelopes,
    "publish-ticks": publishing.publish_ticks,
    "split-tick-messages": publishing.split_tick_messages,
    "export-cells": publishing.export_cells,
    "retrain-month": training.retrain_month,
    "retrain-from-csv": training.retrain_from_csv,
    "retrain-missed-months": training.retrain_missed_months,
    "retrain-per-symbol": training.retrain_per_symbol,
    "fit-monthly-models": training.fit_monthly_models,
    "walk-forward": training.walk_forward,
    "tune-trees": training.tune_trees,
    "train-lookback-model": training.train_lookback_model,
    "fit-lookback-scaler": backtest.fit_lookback_scaler,
    "score-history": backtest.score_history,
    "score-ticks": backtest.score_ticks,
    "serve-forecasts": forecast.serve_forecasts,
    "record-forecasts": forecast.record_forecasts,
    "record-windows": forecast.record_windows,
    "forecast-in-order": forecast.forecast_in_order,
    "forecast-from-history": forecast.forecast_from_history,
    "forecast-with-newest-model": forecast.forecast_with_newest_model,
    "forecast-with-external-model": forecast.forecast_with_external_model,
    "train-and-forecast": flows.train_and_forecast,
    "raise-alerts": forecast.raise_alerts,
    "deduplicate-ticks": monitors.deduplicate_ticks,
    "build-candles": monitors.build_candles,
    "track-sessions": monitors.track_sessions,
    "track-lags": monitors.track_lags,
    "track-traffic": monitors.track_traffic,
    "upsert-series": serving.upsert_series,
    "track-latest": serving.track_latest,
    "track-trails": serving.track_trails,
    "score-forecasts": serving.score_forecasts,
    "read-dashboard": serving.read_dashboard,
    "compact-output": maintenance.compact_output,
    "list-superseded": maintenance.list_superseded,
    "query": run_query,
}

_PRINTED_JOBS = ("query", "read-dashboard")
_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    FileFeed: parse_feed,
    KafkaTopic: parse_feed,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    job_name = options.pop("job")
    result_path = options.pop("result")
    spark = build_session(f"barflow {job_name}", options.pop("local_cores"))
    if "boosting" in inspect.signature(JOBS[job_name]).parameters:
        options["boosting"] = BoostingParams(
            **{field.name: options.pop(field.name) for field in fields(BoostingParams)}
        )
    result = JOBS[job_name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
    elif job_name in _PRINTED_JOBS:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow",
        description="Price-bar analytics and forecasting on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        doc = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine instead of the submitted cluster",
        )
        subparser.set_defaults(result=None)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result",
                help="new folder in which to save the returned rows as Parquet",
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if arg_type is BoostingParams:
        for field in fields(BoostingParams):
            _add_option(parser, field.name, field.type, field.default)
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        is_sequence = get_origin(arg_type) is Sequence
        type_kwargs = (
            {"type": get_args(arg_type)[0], "nargs": "+"}
            if is_sequence
            else {"type": _ARG_PARSERS.get(arg_type, arg_type)}
        )
        default_kwargs = {"default": default, "help": "default: %(default)s"}
        parser.add_argument(
            flag,
            **type_kwargs,
            **(
                {"required": True}
                if default is inspect.Parameter.empty
                else default_kwargs
            ),
        )
