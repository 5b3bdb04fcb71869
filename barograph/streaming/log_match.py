"""Match streams of archive writes and log entries, and report the files that were not logged.

A stream-stream join needs watermarks, which drop late data. Instead, both sides are persisted in a
table partitioned by day, and each micro-batch is joined against the partitions within its time
range. The result is therefore independent of arrival order, batch boundaries and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barograph.functions.keys import extract_key_file_name
from barograph.functions.utc import MINUTE, elapsed_micros, add_duration, utc_date
from barograph.operators.grouping import first_per_group
from barograph.operators.joins import salted_join
from barograph.session import Scratch
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore
from barograph.streaming.runner import feed, replay, start, stream_folder

LOGGING_DEADLINE = 10 * MINUTE

# An event is either an object write (object_key is set) or a log entry (log_id is set).
EVENTS_SCHEMA = {
    "file_name": "string",
    "happened_at": "timestamp",
    "object_key": "string",
    "log_id": "bigint",
    "day": "date",
}
MATCHES_SCHEMA = {
    "object_key": "string",
    "stored_at": "timestamp",
    "is_matched": "boolean",
    "log_id": "bigint",
    "logged_at": "timestamp",
    "day": "date",
}
_OBJECT_COLUMNS = ["object_key", "stored_at", "day"]


def get_matches_table(store: ForecastStore) -> PartitionedTable:
    """Return the table of match results. Unmatched objects are added by `finalize_log_match`."""
    return store.daily_table("log_matches", MATCHES_SCHEMA, "day")


def _get_events_table(store: ForecastStore) -> PartitionedTable:
    return store.daily_table("log_match_events", EVENTS_SCHEMA, "day")


def _select_object_events(events: DataFrame) -> DataFrame:
    objects = events.filter(F.isnotnull("object_key")).withColumnRenamed(
        "happened_at", "stored_at"
    )
    return objects.select("file_name", *_OBJECT_COLUMNS)


def match_events(events: DataFrame) -> DataFrame:
    """Inner join each object to its earliest log entry within the deadline, on file name."""
    log_entries = events.filter(F.isnotnull("log_id")).withColumnRenamed(
        "happened_at", "logged_at"
    )
    log_entries = log_entries.select("file_name", "log_id", "logged_at")
    pairs = salted_join(
        _select_object_events(events),
        log_entries,
        ["file_name"],
        spread_by=["object_key"],
    )
    within_deadline = pairs.filter(
        elapsed_micros("stored_at", "logged_at").between(0, LOGGING_DEADLINE)
    )
    earliest = first_per_group(
        within_deadline, _OBJECT_COLUMNS, ["logged_at", "log_id"]
    )
    return earliest.withColumn("is_matched", F.lit(True)).select(*MATCHES_SCHEMA)


def _match_batch(store: ForecastStore, batch: DataFrame, _: int) -> None:
    events_table = _get_events_table(store)
    matches_table = get_matches_table(store)
    with Scratch(store.spark, "log-match") as scratch:
        batch = scratch.stage(batch.distinct())
        events_table.append_missing(batch, ["happened_at", "object_key", "log_id"])

        bounds = [
            add_duration("happened_at", offset)
            for offset in (-LOGGING_DEADLINE, LOGGING_DEADLINE)
        ]
        bounds_df = batch.select(F.explode(F.array(*bounds)).alias("happened_at"))
        candidates = events_table.read_near(
            bounds_df.withColumn("day", utc_date("happened_at")), ["happened_at"]
        )
        matches = scratch.stage(match_events(candidates))
        existing = matches_table.append_missing(matches, _OBJECT_COLUMNS)

        # Rarely, a match supersedes a stored result: it is earlier, or arrives after finalization.
        rank = F.struct(~F.col("is_matched"), "logged_at", "log_id")
        joined = matches.join(
            existing.select(*_OBJECT_COLUMNS, rank.alias("written")), _OBJECT_COLUMNS
        )
        updates = scratch.stage(
            joined.filter(rank < F.col("written")).select(*MATCHES_SCHEMA)
        )
        if not updates.isEmpty():
            unchanged = matches_table.read_near(updates).join(
                updates, _OBJECT_COLUMNS, "anti"
            )
            matches_table.replace_partitions(updates, unchanged.unionByName(updates))


def start_log_match(
    store: ForecastStore, objects: DataFrame, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write each match as soon as both its object and its log entry have arrived, in any order."""
    object_events = objects.select(
        extract_key_file_name("object_key").alias("file_name"),
        F.col("stored_at").alias("happened_at"),
        "object_key",
    )
    log_events = log.selectExpr(
        "file_name", "meta_created_at AS happened_at", "id AS log_id"
    )
    events = object_events.unionByName(log_events, allowMissingColumns=True)
    writer = events.withColumn("day", utc_date("happened_at")).writeStream
    return start(
        writer.foreachBatch(partial(_match_batch, store)),
        stream_folder(store, "log_match"),
        every,
    )


def get_pending_objects(store: ForecastStore) -> DataFrame:
    """Return the objects that have arrived but have no match result yet."""
    objects = _select_object_events(_get_events_table(store).read()).select(
        *_OBJECT_COLUMNS
    )
    return objects.join(
        get_matches_table(store).read_for_update(), _OBJECT_COLUMNS, "anti"
    )


def finalize_log_match(store: ForecastStore) -> None:
    """Write all pending objects as unmatched. Call this after both streams have ended."""
    get_matches_table(store).append(
        get_pending_objects(store).withColumn("is_matched", F.lit(False))
    )


def stream_archive_log_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw objects and log in arbitrary order and return the match results."""
    store = ForecastStore.scratch(spark)
    objects = read_table(spark, data_dir, "raw_objects").select(
        "object_key", "stored_at"
    )
    log = read_table(spark, data_dir, "ingestion_log")
    start_job = partial(start_log_match, store)
    replay(start_job, feed(objects, F.hash("object_key")), feed(log, F.hash("id")))
    finalize_log_match(store)
    return get_matches_table(store).read().drop("day")
