"""Reports on how each hour's forecast is revised between captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.functions.numbers import round_for_report
from barograph.functions.utc import DAY, MINUTE, elapsed_micros, utc_date, elapsed_units
from barograph.operators.readings import (
    CAPTURE_KEY,
    HOUR_KEY,
    latest_readings,
    recency_order,
    deduplicate_readings,
    deduplicate_readings_by_hour,
    filter_valid_readings,
)
from barograph.operators.series import with_previous_time
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore

ENSEMBLE_MEMBERS = 5
DAYS_AHEAD = (0, 1, 3, 7, 14)


def with_previous_reading(curated: DataFrame) -> DataFrame:
    """Deduplicate readings and add `previous_capture` and `previous_celsius` for the same hour."""
    history_window = Window.partitionBy(*HOUR_KEY).orderBy(CAPTURE_TIME)
    return deduplicate_readings_by_hour(curated).withColumns(
        {
            "previous_capture": F.lag(CAPTURE_TIME).over(history_window),
            "previous_celsius": F.lag(CELSIUS).over(history_window),
        }
    )


def measure_revisions(curated: DataFrame) -> DataFrame:
    """Compare each capture with the location's previous capture over the hours they share."""
    change = F.col(CELSIUS) - F.col("previous_celsius")
    overlaps = (
        with_previous_reading(curated)
        .groupBy(*CAPTURE_KEY, F.col("previous_capture").alias("compared_with"))
        .agg(
            F.count("*").alias("shared_hours"),
            F.count_if(change != 0).alias("changed_hours"),
            F.avg(change).alias("mean_change"),
            F.avg(F.abs(change)).alias("mean_abs_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )
    count_cols = ["shared_hours", "changed_hours"]
    change_cols = ["mean_change", "mean_abs_change", "max_abs_change"]
    # If the previous capture shares any hours with this one, it must be the latest overlap.
    latest_overlaps = overlaps.groupBy(*CAPTURE_KEY).agg(
        F.max(F.struct("compared_with", *count_cols, *change_cols)).alias("newest")
    )
    overlap_stats = F.when(
        F.col("newest.compared_with") == F.col("previous_capture"), F.col("newest")
    )
    return (
        with_previous_time(
            latest_overlaps, [LOCATION], CAPTURE_TIME, "previous_capture"
        )
        .filter(F.isnotnull("previous_capture"))
        .select(
            *CAPTURE_KEY,
            "previous_capture",
            *[
                F.coalesce(overlap_stats[name], F.lit(0)).alias(name)
                for name in count_cols
            ],
            *[
                round_for_report(overlap_stats[name]).alias(name)
                for name in change_cols
            ],
        )
    )


def capture_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions between consecutive captures for a dataset."""
    return measure_revisions(read_table(spark, data_dir, "curated_forecasts"))


def known_ahead(curated: DataFrame, notice: int = DAY) -> DataFrame:
    """Return each hour's latest reading with a lead time of at least `notice` microseconds.

    This point-in-time view supports backtesting without look-ahead bias.
    """
    eligible = curated.filter(elapsed_micros(CAPTURE_TIME, VALID_TIME) >= notice)
    return latest_readings(eligible).withColumn(
        "lead_minutes", elapsed_units(MINUTE, CAPTURE_TIME, VALID_TIME)
    )


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's forecast as of one day earlier for a dataset."""
    return known_ahead(read_table(spark, data_dir, "curated_forecasts"))


def version_history(curated: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hour's forecast, with a validity interval per version."""
    history_window = Window.partitionBy(*HOUR_KEY).orderBy(CAPTURE_TIME)
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        deduplicate_readings(curated)
        .withColumns(
            {
                "is_change": ~F.lag(CELSIUS)
                .over(history_window)
                .eqNullSafe(F.col(CELSIUS)),
                "position": F.row_number().over(history_window),
                "end_position": F.count("*").over(unbounded_window) + 1,
            }
        )
        .filter("is_change")
    )
    next_position = F.coalesce(F.lead("position").over(history_window), "end_position")
    return changes.select(
        *HOUR_KEY,
        F.row_number().over(history_window).alias("version"),
        CELSIUS,
        F.col(CAPTURE_TIME).alias("known_from"),
        F.lead(CAPTURE_TIME).over(history_window).alias("known_until"),
        (next_position - F.col("position")).alias("captures"),
    )


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's version history to a scratch store and read it back."""
    history = version_history(read_table(spark, data_dir, "curated_forecasts"))
    return ForecastStore.scratch(spark).table("forecast_history").replace(history)


def ensemble_of_captures(
    curated: DataFrame, members: int = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Compute the ensemble mean and spread of each hour's latest `members` readings.

    A small spread indicates a stable forecast.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*HOUR_KEY).orderBy(F.desc(CAPTURE_TIME))
    )
    recent_readings = (
        deduplicate_readings(curated)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= members)
    )
    return recent_readings.groupBy(*HOUR_KEY).agg(
        F.count("*").cast("int").alias("members"),
        round_for_report(F.avg(CELSIUS)).alias("mean_celsius"),
        F.min(CELSIUS).alias("min_celsius"),
        F.max(CELSIUS).alias("max_celsius"),
        round_for_report(F.stddev_samp(CELSIUS)).alias("spread_celsius"),
        round_for_report(F.avg((F.col(CELSIUS) < 0).cast("int"))).alias("frost_share"),
    )


def lagged_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-lagged ensemble of each hour's five latest captures for a dataset."""
    return ensemble_of_captures(read_table(spark, data_dir, "curated_forecasts"))


def highs_by_days_ahead(
    curated: DataFrame, days_ahead: Sequence[int] = DAYS_AHEAD
) -> DataFrame:
    """Return each day's high from the last capture made N days earlier, with one column per N."""
    daily_highs = (
        filter_valid_readings(curated)
        .groupBy(*CAPTURE_KEY, utc_date(VALID_TIME).alias("valid_date"))
        .agg(F.max(CELSIUS).alias(CELSIUS))
    )
    lead_days = F.datediff("valid_date", utc_date(CAPTURE_TIME))
    return daily_highs.groupBy(LOCATION, "valid_date").agg(
        *[
            F.max(F.when(lead_days == n, recency_order()))[CELSIUS].alias(f"high_d{n}")
            for n in days_ahead
        ]
    )


def daily_high_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast daily highs at lead times of up to two weeks for a dataset."""
    return highs_by_days_ahead(read_table(spark, data_dir, "curated_forecasts"))
