"""Completeness checks, anomaly detection and gap filling within each loaded capture."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import finite_or_null, floor_div, round_for_report
from barograph.functions.utc import (
    HOUR,
    elapsed_micros,
    add_duration,
    utc_date,
    elapsed_units,
)
from barograph.operators.grouping import repartition_by_keys
from barograph.operators.readings import CAPTURE_KEY, READING_KEY, deduplicate_readings
from barograph.operators.requests import FORECAST_DAYS
from barograph.operators.series import in_overlapping_blocks
from barograph.schemas import CELSIUS, SOURCE_FILE, VALID_TIME
from barograph.sources.dataset import read_table

VALID_CELSIUS_RANGE = (-90, 60)
SPIKE_THRESHOLD_CELSIUS = 10
MIN_STUCK_HOURS = 12
MAX_FILL_GAP = 7 * HOUR


def check_completeness(
    curated: DataFrame, expected_hours: int = FORECAST_DAYS * 24
) -> DataFrame:
    """Check that each source file has exactly one row per forecast hour, each with a temperature."""
    repartitioned = repartition_by_keys(
        curated.withColumn("day", utc_date(VALID_TIME)), [SOURCE_FILE, "day"]
    )
    hourly_stats = repartitioned.groupBy(SOURCE_FILE, "day", VALID_TIME).agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull(CELSIUS)).alias("blanks"),
        F.min(finite_or_null(CELSIUS)).alias("lowest"),
        F.max(finite_or_null(CELSIUS)).alias("highest"),
    )
    has_time = F.isnotnull(VALID_TIME)
    rows_per_hour = F.col("copies")
    file_stats = hourly_stats.groupBy(SOURCE_FILE).agg(
        F.sum(rows_per_hour).alias("row_count"),
        F.sum(F.when(has_time, 0).otherwise(rows_per_hour)).alias("null_times"),
        F.sum("blanks").alias("null_temperatures"),
        F.sum(F.when(has_time, rows_per_hour - 1).otherwise(0)).alias("repeated_rows"),
        F.count_if(has_time & F.isnotnull("lowest")).alias("filled_hours"),
        F.count_if(has_time & (F.col("lowest") < F.col("highest"))).alias(
            "conflicting_hours"
        ),
    )
    is_complete = (F.col("row_count") == expected_hours) & (
        F.col("filled_hours") == expected_hours
    )
    return file_stats.withColumn("is_complete", is_complete)


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of each source file in a dataset's curated table."""
    return check_completeness(read_table(spark, data_dir, "curated_forecasts"))


def flag_readings(curated: DataFrame) -> DataFrame:
    """Return one row per anomalous reading and quality flag.

    `range` marks a physically implausible temperature. `spike` marks a reading more than 10 degrees
    above, or below, both the previous and the next hour. `stuck` marks every reading in a run of 12
    or more identical values in consecutive hours.
    """
    readings, window = in_overlapping_blocks(
        deduplicate_readings(curated),
        CAPTURE_KEY,
        VALID_TIME,
        look_back=MIN_STUCK_HOURS * HOUR,
        look_ahead=HOUR,
    )
    celsius = F.col(CELSIUS)
    run_length = F.col("run_length")

    def diff_from(offset: int) -> Column:
        return celsius - F.max(celsius).over(window.rangeBetween(offset, offset))

    def is_spike(sign: int) -> Column:
        # The epsilon stops floating-point error from flagging a step of exactly ten degrees.
        threshold = SPIKE_THRESHOLD_CELSIUS + 1e-9
        return (sign * F.col("above_before") > threshold) & (
            sign * F.col("above_after") > threshold
        )

    is_consecutive = elapsed_micros(F.lag(VALID_TIME).over(window), VALID_TIME) == HOUR
    is_repeat = is_consecutive & (F.lag(celsius).over(window) == celsius)
    run_start = F.max(F.when(F.col("repeats"), None).otherwise(F.col(VALID_TIME))).over(
        window
    )
    # Readings to flag, counting back from this one. Reaching MIN_STUCK_HOURS flags the whole run so far.
    flagged_hours = {
        "range": F.when(~celsius.between(*VALID_CELSIUS_RANGE), 1),
        "spike": F.when(is_spike(1) | is_spike(-1), 1),
        "stuck": F.when(run_length == MIN_STUCK_HOURS, MIN_STUCK_HOURS).when(
            run_length > MIN_STUCK_HOURS, 1
        ),
    }
    valid_time = add_duration(VALID_TIME, -F.col("hours_back") * HOUR).alias(VALID_TIME)
    return (
        readings.withColumns(
            {
                "above_before": diff_from(-HOUR),
                "above_after": diff_from(HOUR),
                "repeats": is_repeat,
            }
        )
        .withColumn("run_length", elapsed_units(HOUR, run_start, VALID_TIME) + 1)
        .withColumns(flagged_hours)
        .filter(~F.col("is_copy") & F.coalesce(*flagged_hours).isNotNull())
        .unpivot([*READING_KEY, CELSIUS], list(flagged_hours), "flag", "hours")
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)))
        .select(*CAPTURE_KEY, valid_time, "flag", CELSIUS)
    )


def temperature_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the anomalous temperature readings in a dataset."""
    return flag_readings(read_table(spark, data_dir, "curated_forecasts"))


def fill_gaps(curated: DataFrame, longest_gap: int = MAX_FILL_GAP) -> DataFrame:
    """Linearly interpolate the whole hours missing between a capture's readings up to `longest_gap` apart."""
    readings, window = in_overlapping_blocks(
        deduplicate_readings(curated), CAPTURE_KEY, VALID_TIME, look_ahead=longest_gap
    )
    adjacent_pairs = readings.select(
        *CAPTURE_KEY,
        "is_copy",
        F.col(VALID_TIME).alias("before_time"),
        F.lead(VALID_TIME).over(window).alias("after_time"),
        CELSIUS,
        (F.lead(CELSIUS).over(window) - F.col(CELSIUS)).alias("rise"),
    )
    gap_micros = elapsed_micros("before_time", "after_time")
    first_hour = floor_div(F.unix_micros("before_time"), HOUR) + 1
    last_hour = floor_div(F.unix_micros("after_time") - 1, HOUR)
    interpolated = F.col(CELSIUS) + F.col("rise") * (
        elapsed_micros("before_time", VALID_TIME) / gap_micros
    )
    return (
        adjacent_pairs.filter(
            ~F.col("is_copy") & (gap_micros <= longest_gap) & (first_hour <= last_hour)
        )
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn(VALID_TIME, F.timestamp_micros(F.col("hour") * HOUR))
        .select(
            *READING_KEY,
            round_for_report(interpolated).alias("filled_celsius"),
            "before_time",
            "after_time",
        )
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for the short gaps in a dataset's captures."""
    return fill_gaps(read_table(spark, data_dir, "curated_forecasts"))
