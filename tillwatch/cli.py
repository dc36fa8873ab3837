"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.catalog import REPORTS, discover_queries, run_report
from tillwatch.functions.times import utc_now
from tillwatch.ingest import load as loading
from tillwatch.ingest import submissions
from tillwatch.ingest.archive import Archive
from tillwatch.models.marts import FRAUD_THRESHOLD, LABEL_WIDTHS
from tillwatch.plans.build import build_warehouse
from tillwatch.plans.gate import QualityGateError
from tillwatch.plans.incremental import refresh_warehouse
from tillwatch.plans.staleness import stale_daily_dates
from tillwatch.plans.upkeep import TARGET_FILE_BYTES, compact_warehouse, expire_months
from tillwatch.quality.default_rules import default_rules
from tillwatch.quality.rules import Rule, blocking, read_rules
from tillwatch.reports.dashboard import TimeRange, refresh_dashboard
from tillwatch.scoring import registry
from tillwatch.scoring.signals import UserSnapshot, labelled_examples
from tillwatch.session import build_session
from tillwatch.sources.database import Database
from tillwatch.sources.documents import read_documents
from tillwatch.sources.scratch import ScratchTable
from tillwatch.streaming.jobs import STREAM_JOBS
from tillwatch.streaming.runner import StreamRun, read_file_stream
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_TIME_OPTION_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--run-time": {
        **_TIME_OPTION_KWARGS,
        "help": "ISO 8601, in UTC unless it has a zone; by default, now",
    },
    "--source": {"required": True, "help": "the path of the input"},
    "--format": {
        "default": "parquet",
        "help": "parquet, json, orc or the name of a connector",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a read option",
    },
    "--since": {**_TIME_OPTION_KWARGS, "help": "the lower bound on event time"},
    "--open-ended": {
        "action": "store_true",
        "help": "include events dated after the run time",
    },
    "--keep-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a day of the first month to keep",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size that files should approach",
    },
    "--database": {
        "required": True,
        "help": "the catalog database that gets the views",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on what is otherwise set aside or warned of",
    },
    "--rules": {"help": "a Parquet table of checks; by default, the built-in ones"},
    "--fraud-threshold": {
        "type": float,
        "default": FRAUD_THRESHOLD,
        "help": "for high-risk users",
    },
    "--count": {"type": int, "required": True, "help": "how many documents to make"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed and time give the same documents",
    },
    "--fill-seed": {
        "type": int,
        "help": "generate the fields that a request lacks, for test systems",
    },
    "--archive": {"required": True, "help": "the archive's folder"},
    "--url": {
        "required": True,
        "help": "a JDBC address; DATABASE_USER and DATABASE_PASSWORD log in",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder that records the stream's progress",
    },
    "--interval": {
        "help": "such as '30 seconds'; without it, take what has arrived and stop"
    },
    "--data": {"required": True, "help": "a folder of input tables"},
    "--output": {
        "help": "a new folder for the result as Parquet; by default, print some rows"
    },
    "--table": {"required": True, "help": "the name of the table in the database"},
    "--id-column": {
        "default": "source_id",
        "help": "the column that holds the document's id",
    },
    "--split-by": {
        "help": "a numeric or date column by which to read over several connections"
    },
    "job": {"choices": STREAM_JOBS},
    "report": {"choices": REPORTS},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(100, truncate=False)


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    env_vars = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(spark, args.url, credentials)


def _get_rules(spark: SparkSession, args: Arguments) -> list[Rule]:
    rules = (
        read_rules(spark.read.parquet(args.rules)) if args.rules else default_rules()
    )
    return blocking(rules) if args.strict else rules


def load(spark: SparkSession, args: Arguments) -> None:
    """Append new documents to the raw table."""
    options = dict(option.split("=", 1) for option in args.option)
    documents = read_documents(spark, args.source, args.format, **options)
    warehouse = Warehouse(spark, args.warehouse)
    print(
        loading.load_documents(
            documents, warehouse, args.run_time, args.since, args.strict
        )
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the raw table from a Parquet table of numbered export lines."""
    lines = spark.read.schema(schemas.EXPORT_LINE).parquet(args.source)
    print(
        loading.backfill_from_export(
            lines, Warehouse(spark, args.warehouse), args.run_time
        )
    )


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Copy a landing table from a relational database into the raw table."""
    df = _get_database(spark, args).read(args.table, args.split_by)
    print(
        loading.adopt_raw_rows(df, Warehouse(spark, args.warehouse), args.id_column),
        "rows adopted",
    )


def submit(spark: SparkSession, args: Arguments) -> None:
    """Convert a Parquet table of submission requests into documents."""
    requests = spark.read.schema(schemas.SUBMISSION).parquet(args.source)
    print(
        submissions.accept_submissions(
            requests, Warehouse(spark, args.warehouse), args.fill_seed
        )
    )


def generate(spark: SparkSession, args: Arguments) -> None:
    """Generate labelled test transactions in the warehouse's 'documents' folder."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        submissions.generate_documents(warehouse, args.count, args.seed, args.run_time)
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild every layer from the raw table and run data quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _get_rules(spark, args)
    result = build_warehouse(
        None, warehouse, args.run_time, rules, args.fraud_threshold
    )
    result.by_relation().show(truncate=False)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh every layer with newly loaded rows and run data quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _get_rules(spark, args)
    result = refresh_warehouse(warehouse, args.run_time, rules, args.fraud_threshold)
    result.by_relation().show(truncate=False)


def audit(spark: SparkSession, args: Arguments) -> None:
    """List the dates on which the daily table does not reconcile with the operational table."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        stale_daily_dates(warehouse.daily.read(), warehouse.operational.read()), args
    )


def obsolete(spark: SparkSession, args: Arguments) -> None:
    """List folders referenced only by earlier table versions, without deleting them."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables:
        for folder in table.obsolete_folders():
            print(folder)


def expose(spark: SparkSession, args: Arguments) -> None:
    """Register the tables as catalog views for other tools. Later jobs keep the views up to date."""
    Warehouse(spark, args.warehouse).expose(args.database)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the raw table's small files and merge revised rows into their tables."""
    print(
        len(compact_warehouse(Warehouse(spark, args.warehouse), args.file_bytes)),
        "dates compacted",
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Archive expired months of raw data and remove them from every layer."""
    warehouse = Warehouse(spark, args.warehouse)
    target = Archive(spark, args.archive)
    rules = _get_rules(spark, args)
    result = expire_months(
        warehouse, target, args.keep_from, args.run_time, rules, args.fraud_threshold
    )
    result.by_relation().show(truncate=False)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored dashboard panels. The time series covers the last 24 hours by default."""
    warehouse = Warehouse(spark, args.warehouse)
    start = args.since or TimeRange.recent(args.run_time).start
    time_range = TimeRange(start, None if args.open_ended else args.run_time)
    refresh_dashboard(warehouse.raw.read(), warehouse, time_range)[
        "headline_figures"
    ].show(truncate=False)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Copy unarchived raw rows to the archive."""
    print(
        Archive(spark, args.archive).catch_up(Warehouse(spark, args.warehouse).raw),
        "rows archived",
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the fraud and summary marts in a relational database."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _get_database(spark, args)
    for mart in (warehouse.fraud_mart, warehouse.summary_mart):
        database.replace(mart.name, mart.read(), LABEL_WIDTHS)


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train candidate fraud models, promote one if it performs better, and refresh the user snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    operational = warehouse.operational.read()
    model_registry = registry.ModelRegistry(warehouse)
    with ScratchTable(labelled_examples(operational), "examples") as examples:
        registry.retrain(examples.rows, model_registry, args.run_time.date())
    UserSnapshot(warehouse).take(operational)
    model_registry.entries().orderBy("model_version", ascending=False).show(
        truncate=False
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    warehouse, (schema, start_job) = (
        Warehouse(spark, args.warehouse),
        STREAM_JOBS[args.job],
    )
    source = (
        warehouse.raw.loads_folder
        if args.source.rstrip("/") == warehouse.raw.path
        else args.source
    )
    df = read_file_stream(spark, source, schema, args.format)
    # Only the ingest job quarantines malformed JSON lines; the other jobs drop them.
    if args.format == "json" and args.job != "ingest":
        df = df.filter("corrupt_line IS NULL").drop("corrupt_line")
    if args.job == "refresh":
        start_job = partial(start_job, rules=_get_rules(spark, args))
    start_job(
        df, StreamRun(args.checkpoint, args.interval), warehouse
    ).awaitTermination()


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or feature job against the stored warehouse tables."""
    _write_or_show(run_report(args.report, Warehouse(spark, args.warehouse)), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    Warehouse(spark, args.warehouse).create_views(args.run_time)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def queries(spark: SparkSession, args: Arguments) -> None:
    """List the predefined queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    load: "--warehouse --source --format --option --since --strict --run-time",
    backfill: "--warehouse --source --run-time",
    adopt: "--warehouse --url --table --id-column --split-by",
    submit: "--warehouse --source --fill-seed",
    generate: "--warehouse --count --seed --run-time",
    build: "--warehouse --rules --strict --fraud-threshold --run-time",
    refresh: "--warehouse --rules --strict --fraud-threshold --run-time",
    audit: "--warehouse --output",
    obsolete: "--warehouse",
    expose: "--warehouse --database",
    compact: "--warehouse --file-bytes",
    expire: "--warehouse --archive --keep-from --rules --strict --fraud-threshold --run-time",
    dashboard: "--warehouse --since --open-ended --run-time",
    archive: "--warehouse --archive",
    publish: "--warehouse --url",
    retrain: "--warehouse --run-time",
    stream: "job --warehouse --source --format --checkpoint --interval --rules --strict",
    report: "report --warehouse --output",
    sql: "statement --warehouse --output --run-time",
    query: "name --data --output",
    queries: "",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, run_time=utc_now())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if it fails on invalid data or a missing table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (QualityGateError, loading.RefusedDocumentError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
