"""Command-line interface to run the forecast job, audit or load its input, prepare chart data, or run a named query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import SparkSession

from demandloom.plans.forecast_run import forecast_from_files
from demandloom.plans.loading import (
    audit_histories,
    load_and_reconcile,
    load_charts,
    report_on_export,
)
from demandloom.queries.catalog import all_queries
from demandloom.session import session_builder
from demandloom.settings import CHARTS, ForecastSettings
from demandloom.sources.folders import save_table
from demandloom.sources.history_csv import HistoryLayout


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. An invalid path or setting exits with an error message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("demandloom").setLevel(logging.INFO)
    try:
        options.run(session_builder().getOrCreate(), options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"error: {error}\n")


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _dataclass_from_options(ForecastSettings, options)
    layout = _dataclass_from_options(HistoryLayout, options)
    holidays_df = spark.read.parquet(options.holidays) if options.holidays else None
    forecast_from_files(
        spark, options.histories, options.output, settings, holidays_df, layout
    )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    audit_df = audit_histories(
        spark, options.histories, _dataclass_from_options(HistoryLayout, options)
    )
    save_table(audit_df, options.output).groupBy("status", "encoding").count().show()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    reconciliation_df = load_and_reconcile(
        spark,
        options.histories,
        options.output,
        _dataclass_from_options(HistoryLayout, options),
    )
    save_table(reconciliation_df, f"{options.output}/account").show()


def _run_charts(spark: SparkSession, options: argparse.Namespace) -> None:
    points_df = (load_charts if options.per_file else report_on_export)(
        spark, options.forecasts, options.count
    )
    save_table(points_df.dropna(subset="chart_no"), options.output).show()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](spark, options.data)
    (save_table(result_df, options.output) if options.output else result_df).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandloom", description="Monthly demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    history_parser = argparse.ArgumentParser(add_help=False)
    history_parser.add_argument(
        "histories", nargs="+", help="wide CSV order histories, or folders of them"
    )
    history_parser.add_argument("--product-header", metavar="TEXT")
    history_parser.add_argument("--customer-header", metavar="TEXT")
    history_parser.add_argument(
        "--first-month-position", type=int, metavar="N", help="counted from 0"
    )
    history_parser.add_argument("--max-months", type=_parse_int_or_all, metavar="N|all")
    history_parser.set_defaults(**asdict(HistoryLayout()))

    forecast_parser = subparsers.add_parser(
        "forecast",
        parents=[history_parser],
        help="forecast the top series of order histories",
    )
    forecast_parser.add_argument(
        "output",
        help="the folder for the forecast, the failed fits and the rejected files",
    )
    forecast_parser.add_argument(
        "--top-products", type=_parse_int_or_all, metavar="N|all"
    )
    forecast_parser.add_argument(
        "--top-customers", type=_parse_int_or_all, metavar="N|all"
    )
    forecast_parser.add_argument("--horizon", type=int, metavar="MONTHS")
    forecast_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DATE",
        help="train only on earlier months",
    )
    forecast_parser.add_argument(
        "--min-history",
        type=int,
        metavar="MONTHS",
        help="non-zero months that a series needs",
    )
    forecast_parser.add_argument(
        "--holiday-country", metavar="CODE", help="empty for no holidays"
    )
    forecast_parser.add_argument(
        "--holidays",
        metavar="PATH",
        help="a Parquet holiday table; Mexico's are built in",
    )
    forecast_parser.add_argument("--changepoint-scale", type=float, metavar="SCALE")
    forecast_parser.add_argument(
        "--sarima-order", type=_parse_int_list, metavar="p,d,q"
    )
    forecast_parser.add_argument(
        "--sarima-seasonal-order", type=_parse_int_list, metavar="P,D,Q,PERIOD"
    )
    forecast_parser.add_argument(
        "--sarima-limit",
        type=_parse_float_or_none,
        metavar="LIMIT|none",
        help="bounds its coefficients",
    )
    forecast_parser.add_argument(
        "--single-file",
        action="store_true",
        help="export one CSV file, whatever its size",
    )
    for name in ("trees", "max-depth", "components", "clusters", "seed"):
        forecast_parser.add_argument(f"--{name}", type=int, metavar="N")
    forecast_parser.set_defaults(run=_forecast, **asdict(ForecastSettings()))

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[history_parser],
        help="check order histories without loading them",
    )
    audit_parser.add_argument(
        "output", help="where to save the verdicts as a Parquet table"
    )
    audit_parser.set_defaults(run=_run_audit)

    load_parser = subparsers.add_parser(
        "load",
        parents=[history_parser],
        help="store order histories as a monthly panel",
    )
    load_parser.add_argument(
        "output",
        help="the folder for the panel, the rejected files and the account of each file",
    )
    load_parser.set_defaults(run=_run_load)

    charts_parser = subparsers.add_parser(
        "charts", help="prepare the chart data of a saved forecast"
    )
    charts_parser.add_argument(
        "forecasts", help="a forecast CSV file, or a folder of its parts"
    )
    charts_parser.add_argument(
        "output", help="where to save the points as a Parquet table"
    )
    charts_parser.add_argument(
        "--count", type=int, default=CHARTS, help="the number of charts"
    )
    charts_parser.add_argument(
        "--per-file",
        action="store_true",
        help="treat each file as a forecast of its own",
    )
    charts_parser.set_defaults(run=_run_charts)

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output", help="where to save the result as a Parquet table"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _dataclass_from_options(cls: type, options: argparse.Namespace):
    """Instantiate the dataclass ``cls`` from the options that match its field names."""
    return cls(**{field.name: getattr(options, field.name) for field in fields(cls)})


def _parse_int_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_float_or_none(text: str) -> float | None:
    return None if text == "none" else float(text)


def _parse_int_list(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))
