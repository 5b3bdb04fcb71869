"""Reports on the current forecast: the latest reading for each location and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.numbers import round_for_report
from barograph.functions.utc import (
    DAY,
    HOUR,
    build_calendar_columns,
    utc_date,
    utc_hour,
)
from barograph.operators.readings import HOUR_KEY, latest_readings, deduplicate_readings
from barograph.operators.requests import get_configured_locations
from barograph.operators.series import in_overlapping_blocks, stretches
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.sources.dataset import read_table

DEGREE_DAY_BASE_CELSIUS = 18.0
_ALL_HOURS_MASK = (1 << 24) - 1


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("hours"),
        F.min(CELSIUS).alias("min_celsius"),
        F.max(CELSIUS).alias("max_celsius"),
        round_for_report(F.avg(CELSIUS)).alias("mean_celsius"),
    ]


def aggregate_by_location_and_day(curated: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the current forecast by location and `valid_date`."""
    grouped = latest_readings(curated).groupBy(
        LOCATION, utc_date(VALID_TIME).alias("valid_date")
    )
    return grouped.agg(*aggregates)


def current_forecast(curated: DataFrame) -> DataFrame:
    """Return the latest reading and the capture count for each location and hour."""
    return (
        deduplicate_readings(curated)
        .groupBy(*HOUR_KEY)
        .agg(
            F.max(CAPTURE_TIME).alias(CAPTURE_TIME),
            F.max_by(CELSIUS, CAPTURE_TIME).alias(CELSIUS),
            F.count("*").alias("captures"),
        )
    )


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast for a dataset."""
    return current_forecast(read_table(spark, data_dir, "curated_forecasts"))


def summarise_days(curated: DataFrame) -> DataFrame:
    """Compute each location's daily low, high and mean, and the first hour of each extreme."""
    return aggregate_by_location_and_day(
        curated,
        *_summary_aggregates(),
        F.min(F.struct(CELSIUS, VALID_TIME))[VALID_TIME].alias("coldest_at"),
        F.min(F.struct(-F.col(CELSIUS), VALID_TIME))[VALID_TIME].alias("warmest_at"),
    )


def daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily temperature summaries for a dataset."""
    return summarise_days(read_table(spark, data_dir, "curated_forecasts"))


def roll_up(curated: DataFrame) -> DataFrame:
    """Aggregate by location and month, with year and location subtotals and a grand total."""
    rollup_col_by_level = {
        "total": LOCATION,
        "location": "valid_year",
        "year": "valid_month",
    }
    level_conditions = {
        level: F.grouping(name) == 1 for level, name in rollup_col_by_level.items()
    }
    keys = list(rollup_col_by_level.values())
    return (
        latest_readings(curated)
        .withColumns(build_calendar_columns(VALID_TIME))
        .rollup(*keys)
        .agg(
            first_matching_label(level_conditions, "month").alias("level"),
            *_summary_aggregates(),
        )
        .filter("hours > 0")
        .select("level", *keys, "hours", "min_celsius", "max_celsius", "mean_celsius")
    )


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly temperature summaries and subtotals for a dataset."""
    return roll_up(read_table(spark, data_dir, "curated_forecasts"))


def count_degree_days(
    curated: DataFrame, base: float = DEGREE_DAY_BASE_CELSIUS
) -> DataFrame:
    """Compute daily and month-to-date heating and cooling degree days for days with all 24 hours."""
    complete_days = aggregate_by_location_and_day(
        curated,
        F.bit_or(F.call_function("shiftleft", F.lit(1), utc_hour(VALID_TIME))).alias(
            "hours_seen"
        ),
        ((F.min(CELSIUS) + F.max(CELSIUS)) / 2).alias("middle"),
    ).filter(F.col("hours_seen") == _ALL_HOURS_MASK)
    month_to_date = Window.partitionBy(
        LOCATION, F.trunc("valid_date", "month")
    ).orderBy("valid_date")
    heating = F.greatest(F.lit(0.0), base - F.col("middle"))
    cooling = F.greatest(F.lit(0.0), F.col("middle") - base)
    return complete_days.select(
        LOCATION,
        "valid_date",
        round_for_report(heating).alias("heating"),
        round_for_report(cooling).alias("cooling"),
        round_for_report(F.sum(heating).over(month_to_date)).alias("heating_to_date"),
        round_for_report(F.sum(cooling).over(month_to_date)).alias("cooling_to_date"),
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heating and cooling degree days for a dataset."""
    return count_degree_days(read_table(spark, data_dir, "curated_forecasts"))


def find_frost_spells(curated: DataFrame) -> DataFrame:
    """Find runs of consecutive hours below zero. A missing hour ends a spell."""
    hourly = latest_readings(curated).withColumn("is_frost", F.col(CELSIUS) < 0)
    return (
        stretches(
            hourly, [LOCATION], VALID_TIME, "is_frost", step=HOUR, lowest=[CELSIUS]
        )
        .filter("is_frost")
        .select(
            LOCATION,
            F.col("first_time").alias("first_hour"),
            F.col("last_time").alias("last_hour"),
            F.col("length").alias("hours"),
            F.col(CELSIUS).alias("min_celsius"),
        )
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frost spells for a dataset."""
    return find_frost_spells(read_table(spark, data_dir, "curated_forecasts"))


def rank_extremes(curated: DataFrame, places: int = 10) -> DataFrame:
    """Rank the warmest and coldest locations for each day, breaking ties by location name.

    Spark applies the top-`places` limit per task before the shuffle, so no task gets a whole day.
    """
    celsius = F.col("celsius")
    sort_key = F.when(F.col("kind") == "warmest", -celsius).otherwise(celsius)
    rank_window = Window.partitionBy("valid_date", "kind").orderBy(sort_key, LOCATION)
    extremes = F.max(CELSIUS).alias("warmest"), F.min(CELSIUS).alias("coldest")
    return (
        aggregate_by_location_and_day(curated, *extremes)
        .unpivot([LOCATION, "valid_date"], ["warmest", "coldest"], "kind", "celsius")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("valid_date", "kind", "place", LOCATION, celsius)
    )


def daily_extreme_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest and ten coldest locations per day for a dataset."""
    return rank_extremes(read_table(spark, data_dir, "curated_forecasts"))


def smooth_over_day(curated: DataFrame) -> DataFrame:
    """Compute trailing 24-hour statistics and the day-over-day change for each hour."""
    blocks, block_window = in_overlapping_blocks(
        latest_readings(curated), [LOCATION], VALID_TIME, look_back=DAY
    )
    trailing_window = block_window.rangeBetween(1 - DAY, 0)
    previous_day_celsius = F.max(CELSIUS).over(block_window.rangeBetween(-DAY, -DAY))
    rolling_stats = blocks.select(
        *HOUR_KEY,
        "is_copy",
        F.count("*").over(trailing_window).alias("window_hours"),
        round_for_report(F.avg(CELSIUS).over(trailing_window)).alias("mean_celsius"),
        F.min(CELSIUS).over(trailing_window).alias("min_celsius"),
        F.max(CELSIUS).over(trailing_window).alias("max_celsius"),
        round_for_report(F.col(CELSIUS) - previous_day_celsius).alias("day_change"),
    )
    return rolling_stats.filter("NOT is_copy").drop("is_copy")


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour temperature statistics for a dataset."""
    return smooth_over_day(read_table(spark, data_dir, "curated_forecasts"))


def daily_cycle(config: DataFrame, curated: DataFrame) -> DataFrame:
    """Compute each location's mean by local solar hour, and the anomaly from its overall mean."""
    hourly_totals = (
        latest_readings(curated)
        .groupBy(LOCATION, utc_hour(VALID_TIME).alias("utc_hour"))
        .agg(F.count("*").alias("hours"), F.sum(CELSIUS).alias("total"))
    )
    solar_offsets = get_configured_locations(config).select(
        LOCATION, F.round(F.col("longitude") / 15).cast("int").alias("solar_offset")
    )
    location_window = Window.partitionBy(LOCATION)
    hourly_mean = F.col("total") / F.col("hours")
    overall_mean = F.sum("total").over(location_window) / F.sum("hours").over(
        location_window
    )
    return hourly_totals.join(solar_offsets, LOCATION).select(
        LOCATION,
        F.pmod(F.col("utc_hour") + F.col("solar_offset"), F.lit(24)).alias(
            "solar_hour"
        ),
        "hours",
        round_for_report(hourly_mean).alias("mean_celsius"),
        round_for_report(hourly_mean - overall_mean).alias("anomaly_celsius"),
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diurnal temperature profile for a dataset's configured locations."""
    config = read_table(spark, data_dir, "ingestion_config")
    return daily_cycle(config, read_table(spark, data_dir, "curated_forecasts"))
