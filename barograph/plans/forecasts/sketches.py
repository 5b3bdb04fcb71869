"""Approximate statistics over all captures, using bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import is_finite
from barograph.functions.utc import utc_date
from barograph.schemas import CELSIUS, LOCATION, SOURCE_FILE, VALID_TIME
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_DISTINCT_COUNT_COLUMNS = {
    "locations": [LOCATION],
    "source_files": [SOURCE_FILE],
    "location_hours": [LOCATION, VALID_TIME],
}


def estimate_quantiles(curated: DataFrame) -> DataFrame:
    """Estimate each location's 5th, 50th and 95th temperature percentiles across all captures."""
    estimates = F.percentile_approx(
        CELSIUS, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        curated.filter(F.isnotnull(LOCATION) & is_finite(CELSIUS))
        .groupBy(LOCATION)
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles for each location in a dataset."""
    return estimate_quantiles(read_table(spark, data_dir, "curated_forecasts"))


def build_daily_sketches(curated: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable HLL sketches of locations, files and location-hours."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K).alias(name)
        for name, columns in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        curated.filter(F.isnotnull(LOCATION) & F.isnotnull(VALID_TIME))
        .groupBy(utc_date(VALID_TIME).alias("valid_date"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )


def _merged_estimates() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    ]


def estimate_coverage_between(
    sketches: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row of estimates for a date range, without rescanning the curated table."""
    in_range = sketches.filter(F.col("valid_date").between(first_date, last_date))
    return in_range.agg(*_merged_estimates())


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into estimates per day and per calendar month."""
    day = F.col("valid_date")
    period_starts = F.create_map(
        F.lit("day"), day, F.lit("month"), F.trunc(day, "month")
    )
    periods = sketches.select(
        "*", F.explode(period_starts).alias("period", "period_start")
    )
    return periods.groupBy("period", "period_start").agg(*_merged_estimates())


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's daily sketches and use them to estimate daily and monthly coverage."""
    table = ForecastStore.scratch(spark).table("daily_sketches")
    sketches = table.replace(
        build_daily_sketches(read_table(spark, data_dir, "curated_forecasts"))
    )
    return estimate_coverage_by_period(sketches)
