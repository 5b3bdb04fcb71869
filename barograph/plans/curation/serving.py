"""The serving table, which holds only the latest forecast for each location and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.utc import utc_date
from barograph.operators.flatten import parse_valid_documents, flatten_temperatures
from barograph.operators.readings import HOUR_KEY, latest_readings, recency_order
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.session import Scratch, stage
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore

READING_SCHEMA = {
    LOCATION: "string",
    VALID_TIME: "timestamp",
    CAPTURE_TIME: "timestamp",
    CELSIUS: "double",
}
# Changing the bucket count requires rebuilding existing tables, whose partitioning depends on it.
LOCATION_BUCKETS = 16


def get_serving_table(store: ForecastStore, name: str = "latest") -> PartitionedTable:
    """Return a store's serving table, partitioned by valid date and location hash bucket."""
    schema = {**READING_SCHEMA, "valid_date": "date", "location_bucket": "int"}
    return store.daily_table(name, schema, "valid_date", ["location_bucket"])


def with_serving_partition(df: DataFrame) -> DataFrame:
    """Add the serving table's partition columns."""
    bucket = F.pmod(F.xxhash64(LOCATION), F.lit(LOCATION_BUCKETS)).cast("int")
    return df.withColumns(
        {"valid_date": utc_date(VALID_TIME), "location_bucket": bucket}
    )


def upsert_latest(table: PartitionedTable, curated: DataFrame) -> DataFrame:
    """Upsert curated rows and return the location, valid time and `action` of each changed row.

    The latest capture takes precedence, with ties broken by highest temperature, so upserts are
    idempotent and order-independent. Only partitions containing changes are rewritten.
    """
    with Scratch(table.spark, "upsert") as scratch:
        incoming = scratch.stage(with_serving_partition(latest_readings(curated)))
        existing = table.read_near(incoming).select(
            *HOUR_KEY, recency_order().alias("old")
        )
        joined = incoming.join(existing, HOUR_KEY, "left")
        action = F.when(F.isnull("old"), "inserted").when(
            recency_order() > F.col("old"), "updated"
        )
        changes = (
            joined.withColumn("action", action).drop("old").dropna(subset="action")
        )
        changes = stage(changes, "changes")

        affected_partitions = scratch.stage(table.partitions_of(changes))
        unchanged = table.read_partitions(affected_partitions).join(
            changes, HOUR_KEY, "anti"
        )
        table.replace_partitions(
            affected_partitions,
            unchanged.unionByName(changes, allowMissingColumns=True),
        )
    return changes.select(*HOUR_KEY, "action")


def latest_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serving table from a dataset's curated rows, upsert its raw objects and return it."""
    table = get_serving_table(ForecastStore.scratch(spark))
    latest = latest_readings(read_table(spark, data_dir, "curated_forecasts"))
    table.append(stage(with_serving_partition(latest), "current"))
    raw_objects = read_table(spark, data_dir, "raw_objects")
    changes = upsert_latest(
        table, flatten_temperatures(parse_valid_documents(raw_objects))
    )
    return (
        table.read()
        .select(*READING_SCHEMA)
        .join(changes, HOUR_KEY, "left")
        .fillna({"action": "kept"})
    )
