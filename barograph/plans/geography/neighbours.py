"""Nearest-neighbour search, neighbourhood comparisons and gridded temperature maps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import round_for_report
from barograph.functions.sphere import is_valid_coordinate
from barograph.functions.utc import HOUR, add_duration, utc_hour
from barograph.operators.joins import salted_join
from barograph.operators.nearest import find_nearest_neighbours
from barograph.operators.readings import latest_readings
from barograph.operators.requests import get_configured_locations
from barograph.operators.spatial import SiteGrid, get_location_sites
from barograph.plans.forecasts.current import aggregate_by_location_and_day
from barograph.schemas import CELSIUS, COORDINATES, LOCATION, VALID_TIME
from barograph.session import checkpoint
from barograph.sources.dataset import read_table

NEIGHBOURHOOD_RADIUS_M = 50_000

_HOURS = range(24)


def find_nearest(config: DataFrame, count: int = 3) -> DataFrame:
    """Find each location's nearest neighbours, to use as fallbacks when its fetch fails."""
    return find_nearest_neighbours(get_location_sites(config), count)


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each location in a dataset."""
    return find_nearest(read_table(spark, data_dir, "ingestion_config"))


def _build_hourly_arrays(curated: DataFrame) -> DataFrame:
    """Pack the current forecast into a 24-hour array per location and day to make joins cheap.

    Timestamps that aren't on the hour go into separate days, whose start has the same offset.
    """
    hour = F.col("hour")
    hourly_values = [F.max(F.when(hour == index, F.col(CELSIUS))) for index in _HOURS]
    return (
        latest_readings(curated)
        .withColumn("hour", utc_hour(VALID_TIME))
        .groupBy(LOCATION, add_duration(VALID_TIME, -hour * HOUR).alias("day"))
        .agg(F.array(*hourly_values).alias("own"))
    )


def _aggregate_by_hour(agg_func: Callable[[Column], Column], array_col: str) -> Column:
    return F.array(*[agg_func(F.col(array_col)[index]) for index in _HOURS])


def compare_with_neighbours(
    config: DataFrame, curated: DataFrame, radius_m: float = NEIGHBOURHOOD_RADIUS_M
) -> DataFrame:
    """Compare each location's current forecast with the hourly mean of its neighbours.

    A large difference suggests wrong coordinates or a faulty feed. To avoid a pairwise join in
    dense areas, temperatures are pre-aggregated per grid cell and summed over each neighbourhood's
    cells. The location's own value is then subtracted to give a leave-one-out mean.
    """
    locations = get_location_sites(get_configured_locations(config))
    location_days = checkpoint(_build_hourly_arrays(curated).join(locations, LOCATION))

    grid = SiteGrid(location_days, radius_m)
    cell_key = ["level", "cell"]
    cover = grid.cover()
    members = salted_join(
        grid.members(), cover.select(*cell_key).distinct(), cell_key, spread_by=["site"]
    )
    cell_sums = (
        salted_join(location_days, members, ["site"], spread_by=[LOCATION, "day"])
        .groupBy(*cell_key, "day")
        .agg(
            _aggregate_by_hour(F.sum, "own").alias("sum"),
            _aggregate_by_hour(F.count, "own").alias("count"),
        )
    )
    neighbourhood_sums = (
        salted_join(cover, cell_sums, cell_key, spread_by=["site"])
        .groupBy("site", "day")
        .agg(
            *[_aggregate_by_hour(F.sum, name).alias(name) for name in ("sum", "count")]
        )
    )
    own_celsius = F.col("own")
    difference = own_celsius - (F.col("sum") - own_celsius) / (F.col("count") - 1)
    return (
        salted_join(
            location_days, neighbourhood_sums, ["site", "day"], spread_by=[LOCATION]
        )
        .select(LOCATION, F.inline(F.arrays_zip("own", "sum", "count")))
        .filter("own IS NOT NULL AND count > 1")
        .groupBy(LOCATION)
        .agg(
            F.count("*").alias("hours"),
            round_for_report(F.avg(difference)).alias("mean_difference"),
            round_for_report(F.avg(F.abs(difference))).alias("mean_abs_difference"),
        )
    )


def neighbour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location in a dataset with its neighbours within 50 km."""
    config = read_table(spark, data_dir, "ingestion_config")
    return compare_with_neighbours(
        config, read_table(spark, data_dir, "curated_forecasts")
    )


def map_by_degree(config: DataFrame, curated: DataFrame) -> DataFrame:
    """Aggregate the current forecast by day and one-degree cell, weighting locations equally."""
    cell_columns = [
        F.floor(name).cast("int").alias(f"cell_{name}") for name in COORDINATES
    ]
    cells = (
        get_configured_locations(config)
        .filter(is_valid_coordinate(*COORDINATES))
        .select(LOCATION, *cell_columns)
    )
    daily_stats = aggregate_by_location_and_day(
        curated,
        F.min(CELSIUS).alias("low"),
        F.max(CELSIUS).alias("high"),
        F.avg(CELSIUS).alias("mean"),
    )
    return (
        daily_stats.join(cells, LOCATION)
        .groupBy("cell_latitude", "cell_longitude", "valid_date")
        .agg(
            F.count("*").alias("locations"),
            F.min("low").alias("min_celsius"),
            F.max("high").alias("max_celsius"),
            round_for_report(F.avg("mean")).alias("mean_celsius"),
        )
    )


def grid_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset's daily gridded temperature maps."""
    config = read_table(spark, data_dir, "ingestion_config")
    return map_by_degree(config, read_table(spark, data_dir, "curated_forecasts"))
