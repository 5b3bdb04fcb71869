"""Build and send provider requests, and record their outcomes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.utc import utc_date
from barograph.operators.requests import (
    REQUEST_KEY,
    FetchResult,
    ForecastProvider,
    get_configured_locations,
    fetch,
    plan_requests,
)
from barograph.schemas import LOCATION
from barograph.session import stage
from barograph.sources.dataset import read_table
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.providers import RecordedProvider
from barograph.sources.store import ForecastStore

FAILURES_SCHEMA = {
    "run_at": "timestamp",
    LOCATION: "string",
    "attempt": "int",
    "response_id": "bigint",
    "http_status": "int",
    "error_text": "string",
    "cause": "string",
    "provider_reason": "string",
    "run_date": "date",
}

_BLOCKS_PER_TASK = 8


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request for each configured location."""
    return plan_requests(read_table(spark, data_dir, "ingestion_config"))


def build_run_requests(config: DataFrame, runs: DataFrame) -> DataFrame:
    """Build and stage one request per location and `run_at`.

    Locations and runs are both sharded, and each pair of shards is a join key. This distributes
    the cross join evenly across tasks, whether there are many locations, many runs or both.
    """
    num_partitions = int(config.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = math.isqrt(_BLOCKS_PER_TASK * num_partitions)

    def with_shard_keys(df: DataFrame) -> DataFrame:
        def shard_id(col_name: str) -> Column:
            if col_name in df.columns:
                return F.pmod(F.hash(col_name), F.lit(num_shards))
            return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))

        return df.withColumns({"row": shard_id(LOCATION), "column": shard_id("run_at")})

    location_requests = plan_requests(get_configured_locations(config))
    run_times = runs.select("run_at").distinct()
    requests = with_shard_keys(location_requests).join(
        with_shard_keys(run_times), ["row", "column"]
    )
    return stage(requests.drop("row", "column"), "requests")


def get_failures_table(store: ForecastStore) -> PartitionedTable:
    """Return the table of failed attempts for locations that got no valid response in a run."""
    return store.daily_table("ingestion_failures", FAILURES_SCHEMA, "run_date")


def record_failures(store: ForecastStore, fetch_result: FetchResult) -> None:
    """Append a fetch's failures to the failures table. Recording a run is idempotent."""
    failures = fetch_result.failures().withColumn("run_date", utc_date("run_at"))
    if not failures.isEmpty():
        get_failures_table(store).append_missing(failures, [*REQUEST_KEY, "attempt"])


def fetch_runs(
    store: ForecastStore, provider: ForecastProvider, runs: DataFrame
) -> DataFrame:
    """Fetch every configured location in every run, without ingesting anything.

    Valid response bodies are written to the `fetched` table and failed requests to
    `fetch_failures`. Returns one row per request, read back from those two tables.
    """
    result = fetch(build_run_requests(store.config.read(), runs), provider)
    bodies = store.table("fetched").replace(result.answers())
    failures = store.table("fetch_failures").replace(
        result.outcomes().filter("outcome = 'failed'")
    )
    columns = [
        *REQUEST_KEY,
        "outcome",
        "attempts",
        "response_id",
        "http_status",
        "body_bytes",
    ]
    successes = bodies.withColumns(
        {"outcome": F.lit("ok"), "attempts": F.col("attempt")}
    )
    return successes.select(*columns).unionByName(failures.select(*columns))


def forecast_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all of a dataset's runs by replaying its recorded responses."""
    responses = read_table(spark, data_dir, "fetch_responses")
    store = ForecastStore.scratch(spark)
    store.config.append(read_table(spark, data_dir, "ingestion_config"))
    return fetch_runs(store, RecordedProvider(responses), responses)


def ingest_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all of a dataset's runs and return the resulting failures table."""
    responses = read_table(spark, data_dir, "fetch_responses")
    requests = build_run_requests(
        read_table(spark, data_dir, "ingestion_config"), responses
    )
    store = ForecastStore.scratch(spark)
    record_failures(store, fetch(requests, RecordedProvider(responses)))
    return get_failures_table(store).read().drop("run_date")
