"""Timeliness checks: data freshness, capture gaps and ingestion log latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.keys import extract_file_name_timestamp
from barograph.functions.numbers import is_finite
from barograph.functions.utc import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    utc_date,
    elapsed_units,
)
from barograph.operators.quantiles import exact_percentiles
from barograph.operators.readings import CAPTURE_KEY
from barograph.operators.series import with_previous_time
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.sources.dataset import read_table

STALE_AFTER_MINUTES = 24 * 60
LATE_AFTER_SECONDS = 3600
DEFAULT_NOW = datetime(2025, 1, 5, 6)


def check_freshness(config: DataFrame, curated: DataFrame, now: datetime) -> DataFrame:
    """Return the age and horizon of the latest capture as of `now` for each location, configured or not."""
    latest_captures = (
        curated.filter(
            F.isnotnull(LOCATION) & (F.col(CAPTURE_TIME) <= timestamp_literal(now))
        )
        .groupBy(*CAPTURE_KEY)
        .agg(F.max(F.when(is_finite(CELSIUS), F.col(VALID_TIME))).alias("reach"))
        .groupBy(LOCATION)
        .agg(
            F.max(CAPTURE_TIME).alias("last_capture"),
            F.max_by("reach", CAPTURE_TIME).alias("forecast_until"),
        )
    )
    configured_locations = config.select(
        LOCATION, F.lit(True).alias("is_configured")
    ).distinct()
    age_minutes = elapsed_units(MINUTE, "last_capture", timestamp_literal(now))
    status_conditions = {
        "retired": F.isnull("is_configured"),
        "never": F.isnull("last_capture"),
        "stale": age_minutes > STALE_AFTER_MINUTES,
    }
    return configured_locations.join(latest_captures, LOCATION, "full").select(
        LOCATION,
        "last_capture",
        age_minutes.alias("age_minutes"),
        "forecast_until",
        first_matching_label(status_conditions, "fresh").alias("status"),
    )


def location_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Check data freshness for each location in a dataset."""
    config = read_table(spark, data_dir, "ingestion_config")
    return check_freshness(
        config, read_table(spark, data_dir, "curated_forecasts"), now
    )


def find_capture_gaps(curated: DataFrame, longer_than: int = DAY) -> DataFrame:
    """Find gaps between a location's consecutive captures that exceed `longer_than` microseconds."""
    captures = (
        curated.select(LOCATION, F.col(CAPTURE_TIME).alias("gap_end"))
        .dropna()
        .distinct()
    )
    gap_minutes = elapsed_units(MINUTE, "gap_start", "gap_end").alias("gap_minutes")
    return (
        with_previous_time(captures, [LOCATION], "gap_end", "gap_start")
        .filter(elapsed_micros("gap_start", "gap_end") > longer_than)
        .select(LOCATION, "gap_start", "gap_end", gap_minutes)
    )


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capture gaps longer than a day for each location in a dataset."""
    return find_capture_gaps(read_table(spark, data_dir, "curated_forecasts"))


def measure_log_delays(log: DataFrame) -> DataFrame:
    """Return file counts and capture-to-log latency in seconds for each capture date."""
    with_capture_time = log.withColumn(
        "captured_at", extract_file_name_timestamp("file_name")
    )
    delays = with_capture_time.filter(F.isnotnull("captured_at")).select(
        utc_date("captured_at").alias("capture_date"),
        elapsed_units(SECOND, "captured_at", "meta_created_at").alias("delay"),
    )
    daily_stats = delays.groupBy("capture_date").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_files"),
        F.max("delay").alias("max_seconds"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    joined = daily_stats.join(
        exact_percentiles(delays, ["capture_date"], "delay", percentiles),
        "capture_date",
    )
    return joined.select(
        "capture_date", "files", "late_files", *percentiles, "max_seconds"
    )


def log_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency metrics for a dataset's ingestion log."""
    return measure_log_delays(read_table(spark, data_dir, "ingestion_log"))
