"""Command-line interface for maintaining the unified tables and running streaming jobs and built-in queries."""

import argparse
import json
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adweave import streaming
from adweave.errors import AdweaveError, SettingsError
from adweave.plans.refresh import backfill, export, refresh
from adweave.plans.repairs import replay_quarantine
from adweave.query_index import discover_queries
from adweave.reports import CAMPAIGN, REPORT_NAMES, Encoding
from adweave.settings import Run, Settings
from adweave.sinks import TargetSchema
from adweave.sources import (
    FolderWarehouse,
    MetastoreWarehouse,
    StackedWarehouse,
    Warehouse,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adweave").setLevel(logging.INFO)
    try:
        options.command(options)
    except AdweaveError as error:
        print(f"adweave: {error}", file=sys.stderr)
        return 1
    return 0


def _build_tables(options: argparse.Namespace) -> None:
    settings = _load_settings(options, options.disable)
    spark = SparkSession.builder.getOrCreate()
    target = TargetSchema.under(spark, options.target_root, settings)
    repairs = {report: spark.read.parquet(path) for report, path in options.repairs}
    job = partial(options.job, repairs=repairs) if repairs else options.job
    for result in job(
        _warehouse(spark, options),
        target,
        _rates(spark, options),
        settings,
        _create_run(options),
    ):
        if options.register:
            target.register(settings.report(result.report))
        print(json.dumps(asdict(result)))


def _replay(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    spark = SparkSession.builder.getOrCreate()
    warehouse = _warehouse(spark, options)
    target = TargetSchema.under(spark, options.target_root, settings)
    report = settings.report(options.report)
    repairs = spark.read.parquet(options.repairs)
    result = replay_quarantine(
        warehouse,
        target,
        report,
        repairs,
        _rates(spark, options),
        settings,
        _create_run(options),
    )
    print(json.dumps(asdict(result)))


def _run_stream(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    spark = SparkSession.builder.getOrCreate()
    report = settings.report(options.report)
    warehouse = _warehouse(spark, options)
    raw = streaming.read_inbox(spark, options.inbox, report)
    target = TargetSchema.under(spark, options.target_root, settings)
    match options.job:
        case "upsert":
            load_rates = partial(_rates, spark, options)
            query = streaming.start_upsert(
                raw,
                report,
                warehouse,
                target,
                load_rates,
                settings,
                every=options.every,
            )
        case "daily-totals":
            if report.name != CAMPAIGN.name:
                raise SettingsError(
                    "Daily totals are kept for the campaign report only."
                )
            query = streaming.start_daily_totals(
                raw, warehouse, target, settings, every=options.every
            )
        case "load-monitor":
            query = streaming.start_load_monitor(
                raw, report, target, every=options.every
            )
        case _:
            query = streaming.start_dropping_redeliveries(
                raw, report, target, every=options.every
            )
    query.awaitTermination()


def _store_query(options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise SettingsError(
            f"There is no query named '{options.name}'. 'adweave list' shows them all."
        )
    query(SparkSession.builder.getOrCreate(), options.stacked).write.parquet(
        options.output
    )


def _list_queries(_options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:36}{query.__doc__.splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adweave",
        description="Unify the raw ad reports of many brands and stores.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    for job, summary in (
        (refresh, "create or update the unified tables, with one row for each key"),
        (
            export,
            "rebuild the unified tables with every source's newest rows, ties included",
        ),
        (backfill, "merge the whole history of some sources into the unified tables"),
    ):
        build = commands.add_parser(
            job.__name__,
            parents=[_build_table_options_parser(), _build_run_options_parser()],
            help=summary,
        )
        build.add_argument(
            "--disable",
            action="append",
            default=[],
            choices=REPORT_NAMES,
            help="skip this report",
        )
        build.add_argument(
            "--register",
            action="store_true",
            help="also list the tables in the session's catalog",
        )
        if job is backfill:
            build.add_argument(
                "--source",
                action="append",
                dest="backfill_sources",
                metavar="CATALOG.SCHEMA.TABLE",
            )
        else:
            build.add_argument("--lookback-days", type=int, metavar="DAYS")
            build.add_argument("--full-refresh", action=argparse.BooleanOptionalAction)
        if job is refresh:
            build.add_argument(
                "--repairs",
                action="append",
                nargs=2,
                metavar=("REPORT", "PATH"),
                help="for JSON rows",
            )
        build.set_defaults(command=_build_tables, job=job, repairs=[])

    summary = "merge the quarantined JSON rows that repairs make valid"
    replay = commands.add_parser(
        "replay",
        parents=[_build_table_options_parser(), _build_run_options_parser()],
        help=summary,
    )
    replay.add_argument("--report", required=True, choices=REPORT_NAMES)
    replay.add_argument(
        "--repairs", required=True, metavar="PATH", help="a Parquet table"
    )
    replay.set_defaults(command=_replay)

    stream = commands.add_parser(
        "stream",
        parents=[_build_table_options_parser()],
        help="keep a table current as raw rows arrive",
    )
    stream.add_argument(
        "job", choices=["upsert", "daily-totals", "load-monitor", "drop-redeliveries"]
    )
    stream.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="where Parquet files of raw rows arrive",
    )
    stream.add_argument(
        "--report",
        required=True,
        choices=REPORT_NAMES,
        help="the report that they belong to",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes' (default: catch up and stop)",
    )
    stream.set_defaults(command=_run_stream)

    query = commands.add_parser("query", help="store the result of a ready-made query")
    query.add_argument("name")
    query.add_argument(
        "--stacked", required=True, metavar="FOLDER", help="the stacked tables to read"
    )
    query.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new Parquet table"
    )
    query.set_defaults(command=_store_query)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _build_run_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--run-id",
        default=Run().id,
        metavar="ID",
        help="stamped on rows (default: %(default)s)",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="ISO 8601 (default: now)",
    )
    return parser


def _build_table_options_parser() -> argparse.ArgumentParser:
    """Build the parent parser for commands that maintain tables. Options override settings of the same name."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="a TOML file; options take precedence over it",
    )

    source = parser.add_argument_group("raw tables")
    layout = source.add_mutually_exclusive_group(required=True)
    layout.add_argument(
        "--folders",
        metavar="FOLDER",
        help="one folder <catalog>/<schema>/<table> for each table",
    )
    layout.add_argument(
        "--stacked",
        metavar="FOLDER",
        help="source_catalog.parquet and one table for each report",
    )
    layout.add_argument(
        "--metastore",
        action="store_true",
        help="tables in a catalog of the Spark session",
    )
    source.add_argument(
        "--file-format",
        default="parquet",
        metavar="NAME",
        help="of the files in --folders",
    )
    source.add_argument("--source-catalog", metavar="NAME")
    source.add_argument("--source-schema", metavar="NAME")
    source.add_argument("--encoding", choices=[encoding.value for encoding in Encoding])

    currency = parser.add_argument_group("exchange rates")
    rates = currency.add_mutually_exclusive_group()
    rates.add_argument("--rates", metavar="PATH", help="a Parquet table")
    rates.add_argument(
        "--rates-table",
        metavar="NAME",
        help="a table in a catalog of the Spark session",
    )
    currency.add_argument(
        "--currency-conversion", action=argparse.BooleanOptionalAction
    )
    currency.add_argument("--base-currency", metavar="CODE")

    target = parser.add_argument_group("unified tables")
    target.add_argument(
        "--target-root",
        required=True,
        metavar="FOLDER",
        help="where the target schema lies",
    )
    target.add_argument("--target-schema", metavar="NAME")
    target.add_argument("--target-suffix", metavar="TEXT")
    target.add_argument(
        "--amount-conversion",
        action=argparse.BooleanOptionalAction,
        help="store converted amounts",
    )
    target.add_argument(
        "--timezone-conversion",
        action=argparse.BooleanOptionalAction,
        help="store local load times",
    )
    return parser


def _load_settings(
    options: argparse.Namespace, disabled_reports: Sequence[str] = ()
) -> Settings:
    try:
        config = (
            tomllib.loads(options.settings.read_text(encoding="utf-8"))
            if options.settings
            else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"Cannot read {options.settings}: {error}") from error
    overrides = {
        setting.name: getattr(options, setting.name, None)
        for setting in fields(Settings)
    }
    config |= {name: value for name, value in overrides.items() if value is not None}
    for name in disabled_reports:
        config.setdefault("reports", {}).setdefault(name, {})["enabled"] = False
    return Settings.from_mapping(config)


def _create_run(options: argparse.Namespace) -> Run:
    return (
        Run(options.run_id, options.run_time)
        if options.run_time
        else Run(options.run_id)
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.folders:
        return FolderWarehouse(spark, options.folders, options.file_format)
    if options.stacked:
        return StackedWarehouse(spark, options.stacked)
    return MetastoreWarehouse(spark)


def _rates(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if options.rates_table:
        spark.catalog.refreshTable(options.rates_table)
        return spark.table(options.rates_table)
    return spark.read.parquet(options.rates) if options.rates else None
