"""Filtered and deduplicated views of the append-only curated table, used by the analyses.

A *reading* is the temperature forecast by one capture for one location and valid time. Retried
loads can leave duplicates, possibly with different values; deduplication keeps the highest value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.numbers import is_finite
from barograph.functions.utc import DAY, elapsed_units
from barograph.operators.grouping import repartition_by_keys
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME

HOUR_KEY = [LOCATION, VALID_TIME]
CAPTURE_KEY = [LOCATION, CAPTURE_TIME]
READING_KEY = [LOCATION, CAPTURE_TIME, VALID_TIME]


def filter_valid_readings(curated: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows with a location, both timestamps and a finite temperature. Does not deduplicate."""
    return curated.select(*READING_KEY, CELSIUS, *extra_cols).filter(
        F.isnotnull(LOCATION)
        & F.isnotnull(CAPTURE_TIME)
        & F.isnotnull(VALID_TIME)
        & is_finite(CELSIUS)
    )


def deduplicate_readings(curated: DataFrame) -> DataFrame:
    """Return one row per location, capture time and valid time, keeping the highest temperature.

    Each location and valid time then has one row per capture whose horizon covers it, regardless
    of the length of the location's history, so it is small enough to use as a window partition.
    """
    return (
        filter_valid_readings(curated)
        .groupBy(*READING_KEY)
        .agg(F.max(CELSIUS).alias(CELSIUS))
    )


def deduplicate_readings_by_hour(curated: DataFrame) -> DataFrame:
    """Deduplicate readings, partitioned by `HOUR_KEY` so a window on it needs no extra shuffle."""
    return deduplicate_readings(
        repartition_by_keys(filter_valid_readings(curated), HOUR_KEY)
    )


def recency_order() -> Column:
    """Return a sort key whose maximum per location and valid time is the current forecast."""
    return F.struct(CAPTURE_TIME, CELSIUS)


def latest_readings(curated: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest reading for each location, valid time and any `extra_keys`.

    Rows are partially aggregated before the single shuffle.
    """
    keys = [*HOUR_KEY, *extra_keys]
    latest = (
        filter_valid_readings(curated, *extra_keys)
        .groupBy(*keys)
        .agg(F.max(recency_order()).alias("newest"))
    )
    return latest.select(*keys, "newest.*")


def lead_day() -> Column:
    """Return the lead time in whole days; 0 or less unless captured at least a day ahead."""
    return elapsed_units(DAY, CAPTURE_TIME, VALID_TIME).cast("int")


def attach_outcomes(curated: DataFrame) -> DataFrame:
    """Add each hour's outcome to its readings, dropping hours that have no outcome.

    The outcome is a proxy for an observation: the latest reading, if its lead time is under a day.
    """
    latest_first = Window.partitionBy(*HOUR_KEY).orderBy(F.desc(CAPTURE_TIME))
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_outcomes = deduplicate_readings_by_hour(curated).select(
        *READING_KEY,
        lead_day().alias("lead_day"),
        F.col(CELSIUS).alias("forecast_celsius"),
        F.first(CELSIUS).over(running_window).alias("outcome_celsius"),
        F.first(CAPTURE_TIME).over(running_window).alias("outcome_capture"),
    )
    return with_outcomes.filter(elapsed_units(DAY, "outcome_capture", VALID_TIME) <= 0)


def verified_forecasts(curated: DataFrame) -> DataFrame:
    """Return the rows of `attach_outcomes` with a lead time of at least one day."""
    return (
        attach_outcomes(curated).filter(F.col("lead_day") >= 1).drop("outcome_capture")
    )
