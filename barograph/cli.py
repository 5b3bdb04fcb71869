"""The command line: one sub-command per job, for a scheduler or a person to call."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph import schemas
from barograph.operators.captures import DEDUP_WINDOW
from barograph.plans.curation import catalog, dashboards, lineage, load, maintenance
from barograph.plans.ingestion import cycle, fetching, log
from barograph.plans.locations import commits, config
from barograph.plans.models import calibration
from barograph.plans.quality import raw
from barograph.reports import REPORTS, run_report
from barograph.session import build_session, stage
from barograph.sources.dataset import read_table
from barograph.sources.logs import JdbcLog
from barograph.sources.providers import HttpProvider, RecordedProvider
from barograph.sources.store import CURATED_TABLE, ForecastStore
from barograph.sources.tables import JdbcTable, ParquetTable
from barograph.streaming.loading import announce_unloaded, start_incremental_load

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# The data set table behind each parameter of a report.
REPORT_INPUTS = {
    "config": "ingestion_config",
    "submissions": "config_submissions",
    "responses": "fetch_responses",
    "log": "ingestion_log",
    "objects": "raw_objects",
    "manifests": "load_manifests",
    "curated": "curated_forecasts",
}


class CommandFailed(Exception):
    """A failure that needs a message but no stack trace."""


def _store(spark: SparkSession, arguments: Arguments) -> ForecastStore:
    tables = {}
    if arguments.jdbc_options:
        options = json.loads(Path(arguments.jdbc_options).read_text(encoding="utf-8"))
        tables = {
            "config": JdbcTable(
                spark, "ingestion_config", schemas.CONFIG_SCHEMA, options, connections=1
            ),
            "log": JdbcLog(spark, "ingestion_log", schemas.LOG_SCHEMA, options),
        }
    return ForecastStore(spark, arguments.root, arguments.table, **tables)


def _read_parquet(
    spark: SparkSession, path: str, columns: schemas.ColumnTypes
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def _read_submissions(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        reader = spark.read.schema(schemas.to_ddl(schemas.SUBMISSIONS_SCHEMA))
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return _read_parquet(spark, path, schemas.SUBMISSIONS_SCHEMA)


def add_locations(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Insert batches of submitted locations, and show why any were refused."""
    store = _store(spark, arguments)
    submissions = _read_submissions(spark, arguments.submissions)
    return config.insert_batches(
        store.config, submissions, store.table("config_refusals")
    )


def commit_locations(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply batches of submitted locations in turn, each wholly or not at all."""
    submissions = _read_submissions(spark, arguments.submissions)
    return commits.commit_batches(_store(spark, arguments), submissions)


def merge_locations(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Insert new and update changed locations."""
    store = _store(spark, arguments)
    if not isinstance(store.config, ParquetTable):
        raise CommandFailed("A config table in a database can only be added to.")
    submissions = _read_submissions(spark, arguments.submissions)
    return config.merge_submissions(
        store.config, submissions, store.table("config_quarantine")
    )


def ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run one hourly ingestion. It fails only if every location does."""
    if arguments.endpoint:
        provider = HttpProvider(arguments.endpoint, arguments.concurrency)
    else:
        provider = RecordedProvider(
            _read_parquet(spark, arguments.recorded, schemas.RESPONSES_SCHEMA)
        )
    run_at = arguments.run_at or cycle.current_run()
    window = None if arguments.once_only else DEDUP_WINDOW
    report = cycle.run_cycle(_store(spark, arguments), provider, run_at, window)
    if report.agg(F.bool_and(F.col("outcome") == "failed")).first()[0]:
        raise CommandFailed(f"No location got a good response in the run of {run_at}.")
    return report


def backlog(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest recorded runs in order."""
    responses = _read_parquet(spark, arguments.recorded, schemas.RESPONSES_SCHEMA)
    replay = cycle.replay_once_only if arguments.once_only else cycle.replay_backlog
    return replay(_store(spark, arguments), responses)


def failures(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show why locations failed, newest run first."""
    stored = (
        fetching.get_failures_table(_store(spark, arguments)).read().drop("run_date")
    )
    return stored.orderBy(F.desc("run_at"), schemas.LOCATION, "attempt")


def load_keys(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the listed raw objects into the curated table, and show five rows."""
    loaded = load.load_key_list(spark, arguments.root, arguments.keys, arguments.table)
    return catalog.preview(loaded)


def trace(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Record the address, launches, log entry and rows of each object in some key lists."""
    store = _store(spark, arguments)
    manifests = _read_parquet(spark, arguments.manifests, schemas.MANIFESTS_SCHEMA)
    return lineage.record_lineage(store, manifests, store.log.read())


def watch(spark: SparkSession, arguments: Arguments) -> None:
    """Load raw files that something else archives, each once, as they are announced."""
    store = _store(spark, arguments)
    if not arguments.announced_only:
        announce_unloaded(store)
    start_incremental_load(store, arguments.every).awaitTermination()


def register(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Declare the curated table and register all of its partitions."""
    return catalog.register(_store(spark, arguments).curated)


def repair(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load and log whatever is archived but missing from the curated table or the log."""
    store = _store(spark, arguments)
    objects = stage(store.raw.scan(), "objects")
    load.resume_load(store.curated, objects)
    return log.repair_log(store.log, objects)


def reload(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Replace the curated rows of every raw object."""
    store = _store(spark, arguments)
    return maintenance.reload_objects(store.curated, store.raw.scan())


def rebuild_wide(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the table with all six variables from the raw zone."""
    store = _store(spark, arguments)
    load.rebuild_all_variables(store.curated_wide, store.raw.scan())


def validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check every raw object, and copy the faulty ones to the quarantine."""
    store = _store(spark, arguments)
    return raw.quarantine_objects(store.raw.scan(), store.table("raw_quarantine"))


def compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge small curated files and drop repeated rows."""
    where = F.expr(arguments.where) if arguments.where else None
    return maintenance.compact(_store(spark, arguments).curated, where)


def thin(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Keep only the last capture of each location and day before a cutoff."""
    return maintenance.apply_retention(
        _store(spark, arguments).curated, arguments.cutoff
    )


def add_measures(spark: SparkSession, arguments: Arguments) -> None:
    """Give the curated table the five other measures, filled in from the raw files."""
    store = _store(spark, arguments)
    maintenance.add_measures(store.curated, store.raw.scan())


def refresh_dashboards(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Save dashboards, which later loads keep current, and compute them for every day."""
    store = _store(spark, arguments)
    panels = dashboards.read_panels(arguments.panels) if arguments.panels else None
    return dashboards.save_dashboards(store, store.curated.read(), panels)


def train_models(spark: SparkSession, arguments: Arguments) -> None:
    """Learn the forecast's bias, odds of frost and error band from the curated table."""
    calibration.train_models(_store(spark, arguments).curated.read(), arguments.models)


def calibrate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score the current forecast with trained models."""
    return calibration.calibrate(
        _store(spark, arguments).curated.read(), arguments.models
    )


def sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer SQL over weather_forecast."""
    parameters = dict(pair.split("=", 1) for pair in arguments.parameter)
    return catalog.run_sql(
        _store(spark, arguments).curated.read(), arguments.text, parameters
    )


def report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a report. Inputs come from the store if it has them, else from the data set."""
    inputs = {"now": lambda: arguments.now or datetime.now(timezone.utc)}
    if arguments.root:
        store = _store(spark, arguments)
        inputs |= {
            "config": store.config.read,
            "log": store.log.read,
            "objects": store.raw.scan,
            "curated": store.curated.read,
        }

    def get_input(name: str) -> object:
        if name in inputs:
            return inputs[name]()
        if not arguments.data_dir:
            raise CommandFailed(
                f"{arguments.name} needs --data-dir with {REPORT_INPUTS[name]}."
            )
        return read_table(spark, arguments.data_dir, REPORT_INPUTS[name])

    return run_report(arguments.name, get_input)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands."""
    parser = argparse.ArgumentParser(prog="barograph", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument(
            "--root", required=command is not report, help="the storage root"
        )
        options.add_argument(
            "--table", default=CURATED_TABLE, help="the curated table's name"
        )
        options.add_argument(
            "--jdbc-options",
            metavar="FILE",
            help="JSON with Spark's JDBC options, if config and log are in a database",
        )
        options.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        options.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        return options

    moment = datetime.fromisoformat
    for command in (add_locations, commit_locations, merge_locations):
        add(command).add_argument("submissions", help="a CSV file or a Parquet table")

    options = add(ingest)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--endpoint", help="the provider's forecast URL")
    source.add_argument(
        "--recorded", help="a Parquet table of responses to answer from"
    )
    options.add_argument(
        "--run-at", type=moment, help="the run's time; default: this hour"
    )
    options.add_argument("--concurrency", type=int, default=HttpProvider.concurrency)
    once_only = {"action": "store_true", "help": "never log a digest a second time"}
    options.add_argument("--once-only", **once_only)

    options = add(backlog)
    options.add_argument("recorded", help="a Parquet table of responses")
    options.add_argument("--once-only", **once_only)

    options = add(watch)
    options.add_argument(
        "--every", help='an interval such as "5 minutes"; default: run once'
    )
    options.add_argument(
        "--announced-only", action="store_true", help="don't list the raw zone"
    )

    add(load_keys).add_argument("keys", help="object keys joined with commas")
    add(trace).add_argument(
        "manifests", help="a Parquet table of the load job's launches"
    )
    for command in (
        register,
        repair,
        reload,
        rebuild_wide,
        validate,
        add_measures,
        failures,
    ):
        add(command)
    add(compact).add_argument("--where", help="a SQL condition on partition columns")
    add(thin).add_argument("cutoff", type=moment)
    add(refresh_dashboards).add_argument(
        "--panels", help="a folder of <dashboard>/<panel>.sql"
    )
    for command in (train_models, calibrate):
        add(command).add_argument("models", help="the folder of the saved models")

    options = add(sql)
    options.add_argument("text")
    options.add_argument(
        "--parameter", action="append", default=[], metavar="NAME=VALUE"
    )

    options = add(report)
    options.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    options.add_argument("--data-dir", help="a folder of <table>.parquet")
    options.add_argument("--now", type=moment)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one sub-command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    try:
        result = arguments.command(build_session(), arguments)
    except CommandFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.show, truncate=False)
    return 0
