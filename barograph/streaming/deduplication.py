"""Deduplicate payloads on a stream.

`dropDuplicatesWithinWatermark` doesn't fit: its state eviction depends on micro-batch boundaries,
whereas a payload must be accepted again as soon as the window after its last *accepted* occurrence
ends. The table of accepted responses serves as the state instead. Each micro-batch reads only the
day partitions within one window of its rows, so older digests expire and no response is dropped for
arriving late.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barograph.functions.numbers import floor_div
from barograph.functions.utc import DAY, elapsed_micros, add_duration, utc_date
from barograph.operators.captures import DEDUP_WINDOW, get_valid_documents
from barograph.operators.grouping import first_per_group
from barograph.schemas import LOCATION
from barograph.session import Scratch
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore
from barograph.streaming.runner import feed, replay, start, stream_folder

ACCEPTED_SCHEMA = {
    "response_id": "bigint",
    LOCATION: "string",
    "captured_at": "timestamp",
    "file_digest": "string",
}

# Process micro-batches in time buckets of this size to bound the per-minute rows folded per digest.
_TIME_BUCKET_SIZE = 128 * DAY


def deduplicate_within_window(
    incoming_df: DataFrame, accepted_df: DataFrame, window: int
) -> DataFrame:
    """Scan each digest's rows in time order, keeping those with no accepted row within `window`.

    `incoming_df` has at most one row per digest and minute. `accepted_df` holds the rows accepted so
    far. Late rows are also compared with accepted rows that follow them in event time, so accepted
    rows for a digest are always more than `window` apart.
    """
    arrival = F.struct("captured_at", "response_id", LOCATION).alias("arrival")
    combined_df = incoming_df.select("file_digest", arrival).unionByName(
        accepted_df.select("file_digest", "captured_at"), allowMissingColumns=True
    )
    digests_df = combined_df.groupBy("file_digest").agg(
        F.sort_array(F.collect_list("arrival")).alias("arrivals"),
        F.collect_set("captured_at").alias("earlier"),
    )

    def append_unless_duplicate(acc: Column, arrival: Column) -> Column:
        accepted_times = F.array_append(
            "earlier", F.try_element_at(acc, F.lit(-1)).captured_at
        )
        is_duplicate = F.exists(
            accepted_times,
            lambda ts: F.abs(elapsed_micros(ts, arrival.captured_at)) <= window,
        )
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, arrival))

    deduplicated = F.aggregate(
        "arrivals", F.slice("arrivals", 1, 0), append_unless_duplicate
    )
    return digests_df.select("file_digest", F.inline(deduplicated))


def _get_accepted_table(store: ForecastStore) -> PartitionedTable:
    return store.daily_table(
        "accepted_responses", {**ACCEPTED_SCHEMA, "day": "date"}, "day"
    )


def _deduplicate_batch(
    table: PartitionedTable, window: int, documents: DataFrame, _: int
) -> None:
    """Deduplicate and append a micro-batch. Retries are idempotent: stored rows count as duplicates."""
    time_bucket = floor_div(F.unix_micros("captured_at"), _TIME_BUCKET_SIZE)
    window_days = F.sequence(
        *[utc_date(add_duration("captured_at", offset)) for offset in (-window, window)]
    )
    with Scratch(table.spark, "deduplication") as scratch:
        incoming_df = first_per_group(
            documents, ["file_digest", "captured_at"], ["response_id"]
        )
        incoming_df = scratch.stage(incoming_df)
        for (bucket_id,) in sorted(
            incoming_df.select(time_bucket).distinct().collect()
        ):
            bucket_df = incoming_df.filter(time_bucket == bucket_id)
            accepted_df = table.read_near(
                bucket_df.select(F.explode(window_days).alias("day"))
            )
            new_df = deduplicate_within_window(
                bucket_df, accepted_df, window
            ).withColumn("day", utc_date("captured_at"))
            table.append(scratch.stage(new_df))


def start_deduplication(
    store: ForecastStore,
    responses: DataFrame,
    every: str | None = None,
    window: int = DEDUP_WINDOW,
) -> StreamingQuery:
    """Start a query that stores each valid response once, unless its payload was accepted within `window`."""
    documents = get_valid_documents(responses).select(*ACCEPTED_SCHEMA)
    process_batch = partial(_deduplicate_batch, _get_accepted_table(store), window)
    writer = documents.writeStream.foreachBatch(process_batch)
    return start(writer, stream_folder(store, "deduplication"), every)


def read_accepted_responses(store: ForecastStore) -> DataFrame:
    """Return the responses that the stream has accepted so far."""
    return _get_accepted_table(store).read().drop("day")


def stream_digest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's responses through the deduplication stream and return those accepted."""
    store = ForecastStore.scratch(spark)
    responses = read_table(spark, data_dir, "fetch_responses")
    request_minute = F.floor(F.unix_seconds("requested_at") / 60)
    replay(partial(start_deduplication, store), feed(responses, request_minute))
    return read_accepted_responses(store)
