"""Provider health metrics: failures, latency and payload change rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.documents import is_successful_response
from barograph.functions.utc import HOUR, MINUTE, elapsed_units
from barograph.operators.captures import select_captures, get_valid_documents
from barograph.operators.quantiles import exact_percentiles
from barograph.operators.series import stretches, with_previous_time
from barograph.schemas import LOCATION
from barograph.session import checkpoint
from barograph.sources.dataset import read_table


def summarise_runs(responses: DataFrame) -> DataFrame:
    """Return each run's calls, retries, failed locations, p95 latency and hours missed before it."""
    columns = ["response_id", "run_at", LOCATION, "attempt", "elapsed_ms"]
    calls = checkpoint(
        responses.select(*columns, is_successful_response().alias("is_good")).distinct()
    )
    run_stats = (
        calls.groupBy("run_at", LOCATION)
        .agg(
            F.bool_or("is_good").alias("is_good"),
            F.count("*").alias("calls"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
        .groupBy("run_at")
        .agg(
            F.count("*").alias("locations"),
            F.count_if(~F.col("is_good")).alias("failed_locations"),
            F.sum("calls").alias("calls"),
            F.sum("retries").alias("retries"),
        )
    )
    hours_since_previous = elapsed_units(HOUR, "previous_run", "run_at")
    return (
        with_previous_time(run_stats, [], "run_at", "previous_run")
        .join(
            exact_percentiles(calls, ["run_at"], "elapsed_ms", {"p95_ms": 95}),
            "run_at",
            "left",
        )
        .withColumn(
            "missed_before",
            F.when(hours_since_previous < 1, 0).otherwise(hours_since_previous - 1),
        )
        .drop("previous_run")
    )


def fetch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for a dataset's recorded fetch runs."""
    return summarise_runs(read_table(spark, data_dir, "fetch_responses"))


def find_outages(responses: DataFrame, least_runs: int = 2) -> DataFrame:
    """Find streaks of at least `least_runs` failed runs per location, with any recovery time."""
    location_runs = responses.groupBy(LOCATION, "run_at").agg(
        F.bool_or(is_successful_response()).alias("is_good")
    )
    return (
        stretches(location_runs, [LOCATION], "run_at", "is_good")
        .filter(~F.col("is_good") & (F.col("length") >= least_runs))
        .select(
            LOCATION,
            F.col("first_time").alias("first_run"),
            F.col("last_time").alias("last_run"),
            F.col("length").alias("failed_runs"),
            F.col("next_time").alias("recovered_at"),
        )
    )


def fetch_outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outages in a dataset's recorded fetch runs."""
    return find_outages(read_table(spark, data_dir, "fetch_responses"))


def measure_changes(responses: DataFrame) -> DataFrame:
    """Count payload changes and reverts per location, for tuning polling and the deduplication window."""
    captures = select_captures(get_valid_documents(responses)).select(
        LOCATION, "captured_at", "file_digest"
    )
    payload_stats = (
        stretches(captures, [LOCATION], "captured_at", "file_digest")
        .groupBy(LOCATION, "file_digest")
        .agg(
            F.sum("length").alias("captures"),
            F.count("*").alias("stretches"),
            F.max(elapsed_units(MINUTE, "first_time", "last_time")).alias("longest"),
        )
    )
    return payload_stats.groupBy(LOCATION).agg(
        F.sum("captures").alias("captures"),
        F.count("*").alias("payloads"),
        (F.sum("stretches") - 1).alias("changes"),
        F.sum(F.col("stretches") - 1).alias("reverts"),
        F.max("longest").alias("longest_unchanged_minutes"),
    )


def payload_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload change metrics for a dataset's recorded fetch runs."""
    return measure_changes(read_table(spark, data_dir, "fetch_responses"))
