"""Streaming jobs over curated rows: serving table upserts and alerts on large revisions.

The required state is one reading per location and hour. That is table-sized, so it is persisted
in a serving table rather than in an in-memory state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barograph.functions.utc import DAY, elapsed_micros, utc_date
from barograph.operators.readings import (
    HOUR_KEY,
    READING_KEY,
    latest_readings,
    filter_valid_readings,
)
from barograph.plans.curation.serving import (
    READING_SCHEMA,
    get_serving_table,
    upsert_latest,
    with_serving_partition,
)
from barograph.plans.forecasts.revisions import with_previous_reading
from barograph.schemas import CAPTURE_TIME, CELSIUS, SOURCE_FILE, VALID_TIME
from barograph.session import Scratch
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore
from barograph.streaming.runner import feed, replay, start, stream_folder

ALERT_THRESHOLD_CELSIUS = 3
ALERT_HORIZON = 7 * DAY

ALERTS_SCHEMA = {
    **READING_SCHEMA,
    "previous_capture": "timestamp",
    "previous_celsius": "double",
    "change_celsius": "double",
    "valid_date": "date",
}


def start_serving(
    store: ForecastStore, curated: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of curated rows, which may arrive out of order, into the serving table."""
    table = get_serving_table(store)
    writer = curated.writeStream.foreachBatch(
        lambda batch_df, _: upsert_latest(table, batch_df)
    )
    return start(writer, stream_folder(store, "serving"), every)


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's curated rows in arbitrary order and return the serving table."""
    store = ForecastStore.scratch(spark)
    curated = read_table(spark, data_dir, "curated_forecasts")
    replay(partial(start_serving, store), feed(curated, F.hash(SOURCE_FILE)))
    return get_serving_table(store).read().select(*READING_SCHEMA)


def find_large_revisions(
    curated: DataFrame,
    threshold_celsius: float = ALERT_THRESHOLD_CELSIUS,
    horizon: int = ALERT_HORIZON,
) -> DataFrame:
    """Return readings within the horizon that changed by at least the threshold.

    Each reading is compared with the previous one for the same location and hour.
    """
    change = F.col(CELSIUS) - F.col("previous_celsius")
    upcoming = with_previous_reading(curated).filter(
        elapsed_micros(CAPTURE_TIME, VALID_TIME).between(0, horizon)
    )
    revisions = upcoming.withColumn("change_celsius", F.round(change, 6))
    return revisions.filter(F.abs("change_celsius") >= threshold_celsius)


def get_alerts_table(store: ForecastStore) -> PartitionedTable:
    """Return the table of revision alerts."""
    return store.daily_table("revision_alerts", ALERTS_SCHEMA, "valid_date")


def start_revision_alerts(
    store: ForecastStore, curated: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Raise alerts on a stream of curated rows whose micro-batches are ordered by capture time.

    Alerts are written before the baseline is updated, so retries are idempotent: a replayed batch
    can only produce alerts that are already stored.
    """
    alerts_table = get_alerts_table(store)
    baseline_table = get_serving_table(store, "alert_baseline")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(store.spark, "alerts") as scratch:
            latest = scratch.stage(with_serving_partition(latest_readings(batch_df)))
            baseline = scratch.stage(
                baseline_table.read_near(latest).join(latest, HOUR_KEY, "semi")
            )
            alerts = find_large_revisions(
                batch_df.unionByName(baseline.select(batch_df.columns))
            )
            alerts = alerts.withColumn("valid_date", utc_date(VALID_TIME))
            alerts_table.append_missing(scratch.stage(alerts), READING_KEY)
            upsert_latest(baseline_table, latest)

    writer = filter_valid_readings(curated).writeStream.foreachBatch(process_batch)
    return start(writer, stream_folder(store, "revision_alerts"), every)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's curated rows in capture time order and return the resulting alerts."""
    store = ForecastStore.scratch(spark)
    curated = read_table(spark, data_dir, "curated_forecasts")
    replay(
        partial(start_revision_alerts, store),
        feed(curated, F.unix_seconds(CAPTURE_TIME)),
    )
    return get_alerts_table(store).read().drop("valid_date")
