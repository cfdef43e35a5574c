"""Run the weather jobs from a shell or a scheduler.

An input that ends in .parquet is read as a table, any other as a folder of files. A job that
refused part of its input still loads the rest, and exits with status 3.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from skyledger import files
from skyledger.plans import collection, daily_run, exports, loading, maintenance
from skyledger.plans.summaries import DailySummary
from skyledger.queries.catalog import all_queries
from skyledger.reports import daily, dataset, generation
from skyledger.schemas import CURRENT, FORECAST, HISTORY_SOURCE
from skyledger.session import build_session
from skyledger.sources.documents import (
    union_current_and_forecasts,
    scan_response_files,
    scan_history_files,
)
from skyledger.sources.locations import read_locations
from skyledger.sources.service import HttpAnswers, Service
from skyledger.sources.stage_csv import parse_records, scan_stage_csv
from skyledger.sources.store import Store
from skyledger.sources.tables import read_inputs
from skyledger.streaming import boards, monitors
from skyledger.streaming.ingest import start_loading
from skyledger.streaming.runtime import read_response_stream

API_KEY_ENV_VAR = "WEATHER_API_KEY"
EXIT_PARTIALLY_REJECTED = 3
STREAMING_JOBS = {
    "conditions": boards.start_conditions,
    "forecasts": boards.start_forecasts,
    "windows": boards.start_windows,
    "alerts": monitors.start_wind_alerts,
    "outages": monitors.start_outages,
}
_INTERVAL_HELP = "such as '1 minute'; without it, take what has arrived and stop"
_CSV_NAME_HELP = (
    "the name of the stage CSV (default: init_db.csv for history, else after the time)"
)

RejectionCounts = dict[str, int]


def create_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store if it is absent, and optionally import existing tables."""
    store = Store(spark, args.store).create()
    if args.import_from:
        store.import_tables(
            *read_inputs(spark, args.import_from, "cities", "weather_raw")
        )


def collect(spark: SparkSession, args: argparse.Namespace) -> RejectionCounts:
    """Fetch the weather for a list of locations, keep all answers and land the good ones."""
    return collection.collect(
        *_prepare_requests(spark, args),
        args.output,
        datetime.now(UTC),
        not args.no_forecast,
    )


def collect_and_load(spark: SparkSession, args: argparse.Namespace) -> RejectionCounts:
    """The whole daily job: bootstrap a store without facts, then fetch, land, stage and load the day's weather."""
    store = Store(spark, args.store)
    now = datetime.now(UTC)
    return daily_run.collect_and_load(
        store,
        *_prepare_requests(spark, args),
        datetime.combine(args.date or now.date(), now.timetz()),
        history=_read_bootstrap_history(store, args.history),
        history_source=args.history_source,
        history_kind=args.history_kind,
        csv_name=args.csv_name,
        include_forecast=not args.no_forecast,
    ).refused


def run(spark: SparkSession, args: argparse.Namespace) -> RejectionCounts:
    """The daily job for fetched answers: create the store, bootstrap it if it has no facts, and load the day."""
    store = Store(spark, args.store)
    day = _resolve_run_date(args)
    history = _read_bootstrap_history(store, args.history)
    return daily_run.run_day(
        store, history, _read_responses(spark, args, day), day, args.zone
    ).refused


def load(spark: SparkSession, args: argparse.Namespace) -> RejectionCounts:
    """Load history files, current answers, forecasts or stage CSV files into a store."""
    store = Store(spark, args.store)
    provenance = (args.history_source, args.history_kind)
    if args.kind == "history":
        return loading.load_history(
            store, _read_history(spark, args.input), *provenance
        ).refused
    if args.kind == CURRENT:
        return loading.load_current(
            store, _read_responses(spark, args, _resolve_run_date(args)), args.zone
        ).refused
    if args.kind == FORECAST:
        return loading.load_forecasts(
            store, _read_responses(spark, args, _resolve_run_date(args), FORECAST)
        ).refused
    if _is_parquet_path(args.input):
        return loading.load_csv(
            store, parse_records(spark.read.parquet(args.input)), *provenance
        ).refused
    return loading.load_csv(
        store, scan_stage_csv(spark, args.input), *provenance
    ).refused


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the Parquet files of current answers that arrive in an inbox."""
    answers = read_response_stream(spark, args.inbox)
    store = Store(spark, args.store)
    start_loading(
        answers, store, args.progress, args.zone, args.interval
    ).awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table over the answers that arrive in an inbox."""
    STREAMING_JOBS[args.table](
        read_response_stream(spark, args.inbox), args.output, interval=args.interval
    ).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the last answer per day, kind and location of a folder of input tables or of the output of `collect`."""
    collection.archive(
        union_current_and_forecasts(
            *read_inputs(spark, args.data, "current_docs", "forecast_docs")
        ),
        args.output,
    )


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the faulty documents of a folder of input tables or of the output of `collect`."""
    current, forecasts = read_inputs(spark, args.data, "current_docs", "forecast_docs")
    path = f"{args.data}/history_docs.parquet"
    history = (
        _read_history(spark, path) if files.exists(spark, path) else current.limit(0)
    )
    collection.quarantine(current, forecasts, history, args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the observations in some answers that the store misses, whatever their run or day."""
    maintenance.backfill(
        Store(spark, args.store), _read_responses(spark, args, args.date)
    ).filter("added > 0").show()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold places that are stored several times, and their facts, together."""
    maintenance.deduplicate_cities(Store(spark, args.store)).show()


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the facts from before a day to the store's archive."""
    maintenance.expire(Store(spark, args.store), args.before)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of some days, or of all."""
    maintenance.compact(Store(spark, args.store), args.days or None)


def refresh_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the table of daily temperatures up to date with a store."""
    DailySummary(spark, args.output).refresh(Store(spark, args.store).facts.read())


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten history files or current answers into a stage CSV, and print its path."""
    if args.kind == "history":
        print(
            exports.export_history_csv(
                _read_history(spark, args.input), args.output, args.csv_name
            )
        )
    else:
        print(
            exports.export_current_csv(
                _read_responses(spark, args, _resolve_run_date(args)),
                args.output,
                args.csv_name,
            )
        )


def build_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write train, val and test sets of text pairs from current answers."""
    dataset.write_dataset(
        _read_responses(spark, args, args.date), args.output, args.seed
    )


def write_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the daily report of every city in a store."""
    store = Store(spark, args.store)
    daily.write_reports(
        store.facts.read(), store.cities.read(), args.output, args.lang, args.zone
    )


def generate_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let the best model in a Parquet table of checkpoints write a report for every city and day of a store."""
    store = Store(spark, args.store)
    model = generation.load_best_checkpoint(spark.read.parquet(args.checkpoints))
    days = daily.compute_daily_metrics(store.facts.read(), store.cities.read())
    generation.write_with_model(days, model, args.lang).write.parquet(args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the newest written reports of a city."""
    for row in daily.look_up(
        daily.report_table(spark, args.reports), args.city, args.lang
    ).take(args.days):
        print(row.report)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables or on a store."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *arguments: str, days: str | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for argument in arguments:
            options.add_argument(argument)
        if days:
            options.add_argument(
                "--date",
                type=date.fromisoformat,
                help=f"the day of the answers (default: {days})",
            )
            options.add_argument(
                "--zone", default="UTC", help="the time zone of that day"
            )
        return options

    command(create_store, "store").add_argument(
        "--import-from", help="a folder with the two tables as Parquet"
    )
    whole_job = command(collect_and_load, "store", "locations")
    loader = command(load, "store", "input", days="today")
    for options in (command(collect, "locations", "output"), whole_job):
        options.add_argument(
            "--service-url",
            required=True,
            help=f"its key is read from {API_KEY_ENV_VAR}",
        )
        options.add_argument("--units", default=Service.units)
        options.add_argument("--lang", default=Service.lang)
        options.add_argument("--connections", type=int, default=HttpAnswers.connections)
        options.add_argument("--no-forecast", action="store_true")
    for options in (whole_job, loader):
        options.add_argument(
            "--history-source",
            default=HISTORY_SOURCE,
            help="the source of facts from history",
        )
        options.add_argument(
            "--history-kind", default=FORECAST, help="the kind of facts from history"
        )
    whole_job.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the UTC day of the run (default: today)",
    )
    whole_job.add_argument(
        "--history", help="history files, read only if the store has no facts"
    )
    whole_job.add_argument("--csv-name", help=_CSV_NAME_HELP)
    loader.add_argument(
        "--kind", choices=["history", CURRENT, FORECAST, "csv"], required=True
    )
    command(run, "store", "history", "input", days="today")
    options = command(stream, "store", "inbox", "progress")
    options.add_argument("--zone", default="UTC")
    options.add_argument("--interval", help=_INTERVAL_HELP)
    options = command(watch, "inbox", "output")
    options.add_argument("--table", choices=list(STREAMING_JOBS), required=True)
    options.add_argument("--interval", help=_INTERVAL_HELP)
    command(archive, "data", "output")
    command(quarantine, "data", "output")
    command(backfill, "store", "input", days="all")
    command(repair, "store")
    command(expire, "store").add_argument("before", type=date.fromisoformat)
    command(compact, "store").add_argument("days", nargs="*", type=date.fromisoformat)
    command(refresh_summary, "store", "output")
    options = command(export_csv, "input", "output", days="today")
    options.add_argument("--csv-name", help=_CSV_NAME_HELP)
    options.add_argument("--kind", choices=["history", CURRENT], required=True)
    command(build_dataset, "input", "output", days="all").add_argument(
        "--seed", type=int, default=42
    )
    options = command(write_reports, "store", "output")
    options.add_argument(
        "--lang",
        nargs="+",
        choices=list(daily.REPORT_TEMPLATES),
        default=list(daily.REPORT_TEMPLATES),
    )
    options.add_argument("--zone", default="Asia/Seoul")
    command(generate_reports, "store", "checkpoints", "output").add_argument(
        "--lang", nargs="+", default=["en", "ko"]
    )
    options = command(report, "reports", "city")
    options.add_argument("--lang", choices=list(daily.REPORT_TEMPLATES), default="en")
    options.add_argument("--days", type=int, default=1)
    options = command(query)
    options.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument("data")
    options.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return EXIT_PARTIALLY_REJECTED if args.job(spark, args) else 0


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _resolve_run_date(args: argparse.Namespace) -> date:
    return args.date or datetime.now(ZoneInfo(args.zone)).date()


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if _is_parquet_path(path)
        else scan_history_files(spark, path)
    )


def _read_bootstrap_history(store: Store, path: str | None) -> DataFrame | None:
    return (
        _read_history(store.spark, path)
        if path and daily_run.needs_bootstrap(store.create())
        else None
    )


def _prepare_requests(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Service, HttpAnswers]:
    service = Service(
        args.service_url, os.environ.get(API_KEY_ENV_VAR), args.units, args.lang
    )
    return read_locations(spark, args.locations), service, HttpAnswers(args.connections)


def _read_responses(
    spark: SparkSession, args: argparse.Namespace, day: date | None, kind: str = CURRENT
) -> DataFrame:
    """Answers from a table, from a folder of JSON files, or those that `collect` landed on a day or on all days."""
    if _is_parquet_path(args.input):
        return spark.read.parquet(args.input)
    if collection.landing_table(spark, args.input).exists():
        return collection.read_landed_documents(spark, args.input, day, kind, args.zone)
    noon = datetime.combine(_resolve_run_date(args), time(12), ZoneInfo(args.zone))
    return scan_response_files(spark, args.input, noon, kind)
