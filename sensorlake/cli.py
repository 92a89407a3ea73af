"""Fetch hourly air-quality readings, and turn them into tables and dashboard data."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.functions.clock import as_utc, utc_now
from sensorlake.plans import fetch, retention, transform, update, views
from sensorlake.plans.lake import Lake
from sensorlake.queries.catalog import all_queries
from sensorlake.session import build_session
from sensorlake.sources.dataset import read_cities
from sensorlake.sources.provider import Provider, fetch_cities
from sensorlake.sources.raw_folder import RawFolder
from sensorlake.streaming.ingest import RawToDashboard


def _resolve_now(args: Namespace) -> datetime:
    return as_utc(args.now) if args.now else utc_now()


def _resolve_pollutants(args: Namespace) -> dict[str, str]:
    return {**POLLUTANTS, **dict(args.pollutant)}


def _fetch_from_provider(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    cities = read_cities(spark, args.cities)
    return (
        fetch_cities(
            cities, Provider(args.endpoint), utc_now(), _resolve_pollutants(args)
        ),
        cities,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save, compression="zstd")
    else:
        df.show(args.rows, truncate=60)


def _fetch(spark: SparkSession, args: Namespace) -> int:
    """Fetch readings for every city and land the raw responses. Exits with 1 if all cities fail."""
    attempts, cities = _fetch_from_provider(spark, args)
    return fetch.land_responses(
        attempts, cities, args.raw, args.out, args.source
    ).exit_code


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver, gold and the dashboard payloads from all raw files."""
    transform.transform(
        spark,
        args.raw,
        args.out,
        _resolve_now(args),
        _resolve_pollutants(args),
        args.with_archive,
    )


def _run(spark: SparkSession, args: Namespace) -> int:
    """Fetch, then transform."""
    report, _ = fetch.fetch_and_transform(
        *_fetch_from_provider(spark, args),
        args.raw,
        args.out,
        _resolve_now(args),
        args.source,
        _resolve_pollutants(args),
        args.with_archive,
    )
    return report.exit_code


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver, gold and the payloads from bronze, e.g. after an interrupted run."""
    lake = Lake(spark, args.out, _resolve_pollutants(args))
    transform.rebuild(lake, lake.bronze(), _resolve_now(args))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest new raw files, updating only the affected days."""
    update.update(
        spark, args.raw, args.out, _resolve_now(args), _resolve_pollutants(args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update incrementally with Structured Streaming; runs continuously if --every is given."""
    raw_folder = RawFolder(spark, args.raw)
    job = RawToDashboard(
        spark, args.out, lambda: _resolve_now(args), _resolve_pollutants(args)
    )
    if args.every:
        job.follow(raw_folder, args.every)
    else:
        job.catch_up(raw_folder)
        job.sweep(raw_folder)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Exclude rows loaded from faulty raw files and correct all layers downstream of bronze."""
    files = spark.read.text(args.files).toDF("filename")
    layers = views.open_published_layers(spark, args.out, _resolve_pollutants(args))
    if isinstance(layers, Lake):
        layers.record_withdrawal(files)
        transform.rebuild(layers, layers.bronze(), _resolve_now(args))
    else:
        layers.withdraw(files, _resolve_now(args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables written by update or stream, and print the folders safe to delete."""
    print(
        *update.IncrementalLayers(spark, args.out).compact(args.file_mb * 2**20),
        sep="\n",
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Copy old raw files into a verified archive, and print the day folders safe to delete."""
    raw_folder = RawFolder(spark, args.raw)
    retention_period = timedelta(days=args.keep_days)
    archived_days = retention.Archive(spark, args.to).take_in(
        raw_folder, _resolve_now(args), retention_period
    )
    print(*(f"{args.raw}/{day}" for day in archived_days), sep="\n")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the published tables: bronze, silver, gold_latest and so on."""
    _save_or_show(
        views.run_sql(
            spark, args.out, args.text, _resolve_now(args), _resolve_pollutants(args)
        ),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report each city's recent mean, festival ratio, stability and correlation with ozone."""
    _save_or_show(
        views.archive_report(spark, args.out, args.festival, _resolve_now(args)), args
    )


def _lineage(spark: SparkSession, args: Namespace) -> None:
    """Trace every daily summary to its source bronze rows and raw files."""
    _save_or_show(views.lineage(spark, args.out, _resolve_now(args)), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the published tables or a data folder."""
    query = all_queries()[args.name]
    accepts_now = "now" in inspect.signature(query).parameters
    _save_or_show(
        query(spark, args.data, **({"now": _resolve_now(args)} if accepts_now else {})),
        args,
    )


def _parse_pollutant_arg(text: str) -> tuple[str, str]:
    column, _, provider_field = text.partition("=")
    if not (column.isidentifier() and provider_field.isidentifier()):
        raise ArgumentTypeError("expected COLUMN=LIST, such as nh3=ammonia")
    return column, provider_field


_OPTIONS = {
    "--cities": {"required": True, "help": "the city list, as CSV or Parquet"},
    "--endpoint": {"required": True, "help": "the address of the provider's API"},
    "--source": {
        "required": True,
        "help": "the provider's name, to be stamped on snapshots",
    },
    "--raw": {"required": True, "help": "the folder that holds the raw day folders"},
    "--out": {
        "required": True,
        "help": "the folder of the tables, payloads and reports",
    },
    "--data": {
        "required": True,
        "help": "a job's output folder, or one of <table>.parquet",
    },
    "--files": {
        "required": True,
        "help": "text with one raw/YYYY-MM-DD/NAME.json on each line",
    },
    "--festival": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the week's first day",
    },
    "--file-mb": {
        "type": int,
        "default": 256,
        "help": "the size of bronze's packed files",
    },
    "--to": {"required": True, "help": "the folder of the archive"},
    "--with-archive": {
        "metavar": "FOLDER",
        "help": "also read the raw files of this archive",
    },
    "--keep-days": {
        "type": int,
        "default": retention.RETENTION.days,
        "help": "days to leave raw",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "act as of this time; UTC unless stated",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "time between batches, such as '5 minutes'",
    },
    "--pollutant": {
        "type": _parse_pollutant_arg,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=LIST",
        "help": "carry one more pollutant, such as nh3=ammonia",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write all rows to this new folder instead",
    },
    "text": {"help": "the statement; it may use :now, naqi_pm25() and naqi_category()"},
    "name": {"choices": all_queries(), "metavar": "NAME", "help": "one of %(choices)s"},
}

_PROVIDER_OPTIONS = ("--cities", "--endpoint", "--source")
_LAYER_OPTIONS = ("--out", "--now", "--pollutant")
_COMMANDS = {
    "fetch": (_fetch, (*_PROVIDER_OPTIONS, "--raw", "--out", "--pollutant")),
    "transform": (_transform, ("--raw", *_LAYER_OPTIONS, "--with-archive")),
    "run": (_run, (*_PROVIDER_OPTIONS, "--raw", *_LAYER_OPTIONS, "--with-archive")),
    "rebuild": (_rebuild, _LAYER_OPTIONS),
    "update": (_update, ("--raw", *_LAYER_OPTIONS)),
    "stream": (_stream, ("--raw", *_LAYER_OPTIONS, "--every")),
    "withdraw": (_withdraw, ("--files", *_LAYER_OPTIONS)),
    "compact": (_compact, ("--out", "--file-mb")),
    "archive": (_archive, ("--raw", "--to", "--keep-days", "--now")),
    "sql": (_sql, ("text", *_LAYER_OPTIONS, "--rows", "--save")),
    "report": (_report, ("--out", "--festival", "--now", "--rows", "--save")),
    "lineage": (_lineage, ("--out", "--now", "--rows", "--save")),
    "query": (_query, ("name", "--data", "--now", "--rows", "--save")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("sensorlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    return args.action(SparkSession.getActiveSession() or build_session(), args) or 0
