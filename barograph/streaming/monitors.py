"""Streaming job that monitors the provider's failure rate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barograph.functions.documents import is_successful_response
from barograph.functions.utc import DAY, HOUR, add_duration, utc_date
from barograph.session import Scratch
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore
from barograph.streaming.runner import feed, replay, start, stream_folder

THROTTLED_STATUS = 429
ALERT_THRESHOLD_PERCENT = 20

CALLS_SCHEMA = {
    "response_id": "bigint",
    "requested_at": "timestamp",
    "http_status": "int",
    "is_good": "boolean",
    "day": "date",
}
ERROR_WINDOWS_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "calls": "bigint",
    "failures": "bigint",
    "throttled": "bigint",
    "unanswered": "bigint",
    "is_alert": "boolean",
    "day": "date",
}


def count_error_windows(calls: DataFrame) -> DataFrame:
    """Count calls and failures in 60-minute windows that slide every 15 minutes."""
    failure_count = F.count_if(~F.col("is_good"))
    counts = calls.groupBy(F.window("requested_at", "60 minutes", "15 minutes")).agg(
        F.count("*").alias("calls"),
        failure_count.alias("failures"),
        F.count_if(F.col("http_status") == THROTTLED_STATUS).alias("throttled"),
        F.count_if(F.isnull("http_status")).alias("unanswered"),
        (failure_count * 100 > F.count("*") * ALERT_THRESHOLD_PERCENT).alias(
            "is_alert"
        ),
    )
    window = F.col("window")
    return counts.withColumns(
        {
            "window_start": window.start,
            "window_end": window.end,
            "day": utc_date(window.start),
        }
    ).select(*ERROR_WINDOWS_SCHEMA)


def get_error_windows_table(store: ForecastStore) -> PartitionedTable:
    """Return the table of failure counts per window, including windows that are still open."""
    return store.daily_table("error_windows", ERROR_WINDOWS_SCHEMA, "day")


def start_error_watch(
    store: ForecastStore, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the window counts from responses that may be duplicated or arbitrarily late.

    A streaming windowed aggregation would have to either drop late rows or keep unbounded state.
    Instead, calls are deduplicated and stored, and each micro-batch recomputes the windows in the
    day partitions it affects.
    """
    calls_table = store.daily_table("calls", CALLS_SCHEMA, "day")
    windows_table = get_error_windows_table(store)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(store.spark, "calls") as scratch:
            update_window_counts(scratch.stage(batch_df.distinct()))

    def update_window_counts(calls: DataFrame) -> None:
        calls_table.append_missing(calls, ["response_id"])

        def get_days_at_offsets(*offsets: int) -> DataFrame:
            days = F.array(
                *[utc_date(add_duration("requested_at", offset)) for offset in offsets]
            )
            return calls.select(F.explode(days).alias("day"))

        # A call falls in windows that started up to an hour earlier, and a day's last windows
        # extend into the next day.
        affected_days = get_days_at_offsets(-HOUR, 0)
        counts = count_error_windows(
            calls_table.read_near(get_days_at_offsets(-HOUR, 0, DAY))
        )
        windows_table.replace_partitions(
            affected_days, counts.filter(windows_table.near(affected_days))
        )

    calls = responses.withColumns(
        {"is_good": is_successful_response(), "day": utc_date("requested_at")}
    )
    writer = calls.select(*CALLS_SCHEMA).writeStream.foreachBatch(process_batch)
    return start(writer, stream_folder(store, "error_watch"), every)


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's responses in arbitrary order and return the window counts."""
    store = ForecastStore.scratch(spark)
    responses = read_table(spark, data_dir, "fetch_responses")
    replay(partial(start_error_watch, store), feed(responses, F.hash("response_id")))
    return get_error_windows_table(store).read().drop("day")
