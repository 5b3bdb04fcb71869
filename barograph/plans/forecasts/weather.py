"""Reports covering additional weather variables, computed directly from the raw documents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.functions.numbers import round_for_report
from barograph.functions.utc import parse_valid_time, utc_date
from barograph.operators.flatten import explode_hours, parse_valid_documents
from barograph.operators.grouping import first_per_group
from barograph.operators.readings import CAPTURE_KEY, HOUR_KEY
from barograph.schemas import CAPTURE_TIME, LOCATION, VALID_TIME
from barograph.sources.dataset import read_table

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
CALM_THRESHOLD_KMH = 1

_OUTLOOK_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pressure_msl",
)
_WIND_VARIABLES = ("wind_speed_10m", "wind_direction_10m")


def _parse_captured_documents(objects: DataFrame) -> DataFrame:
    return parse_valid_documents(objects).dropna(subset=CAPTURE_KEY)


def outlook(objects: DataFrame) -> DataFrame:
    """Aggregate daily weather from each location's latest document with a parseable valid time."""
    has_valid_time = F.exists("time", lambda text: parse_valid_time(text).isNotNull())
    document = F.struct(CAPTURE_TIME, "time", *_OUTLOOK_VARIABLES)
    latest_documents = (
        _parse_captured_documents(objects)
        .filter(has_valid_time)
        .groupBy(LOCATION)
        .agg(F.max_by(document, F.struct(CAPTURE_TIME, "object_key")).alias("document"))
        .select(LOCATION, "document.*")
    )
    hourly = (
        explode_hours(latest_documents, _OUTLOOK_VARIABLES)
        .drop("time")
        .dropna(subset=[VALID_TIME])
    )
    return (
        first_per_group(hourly, HOUR_KEY, ["position"])
        .groupBy(LOCATION, utc_date(VALID_TIME).alias("valid_date"), CAPTURE_TIME)
        .agg(
            F.count("*").alias("hours"),
            F.min("temperature_2m").alias("min_celsius"),
            F.max("temperature_2m").alias("max_celsius"),
            round_for_report(F.avg("relative_humidity_2m")).alias("mean_humidity"),
            round_for_report(F.sum("precipitation")).alias("precipitation_mm"),
            F.max("wind_speed_10m").alias("max_wind_kmh"),
            round_for_report(F.avg("pressure_msl")).alias("mean_pressure_hpa"),
        )
    )


def daily_weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily weather outlook from a dataset's raw objects."""
    return outlook(read_table(spark, data_dir, "raw_objects"))


def wind_by_sector(objects: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per location and sector from each hour's latest forecast."""
    documents = _parse_captured_documents(objects).dropna(subset=_WIND_VARIABLES)
    hourly = explode_hours(documents, _WIND_VARIABLES).dropna(
        subset=[VALID_TIME, *_WIND_VARIABLES]
    )
    latest = F.max(F.struct(CAPTURE_TIME, "object_key", "position", *_WIND_VARIABLES))
    latest_winds = hourly.groupBy(*HOUR_KEY).agg(
        latest.wind_speed_10m.alias("speed"),
        latest.wind_direction_10m.alias("direction"),
    )

    width = 360 / len(COMPASS_SECTORS)
    index = F.floor((F.pmod("direction", F.lit(360)) + width / 2) / width) % len(
        COMPASS_SECTORS
    )
    compass_sector = F.get(F.lit(COMPASS_SECTORS), index.cast("int"))
    sector = F.when(F.col("speed") < CALM_THRESHOLD_KMH, "calm").otherwise(
        compass_sector
    )
    sector_stats = latest_winds.groupBy(LOCATION, sector.alias("sector")).agg(
        F.count("*").alias("hours"),
        F.avg("speed").alias("mean_kmh"),
        F.max("speed").alias("max_kmh"),
    )
    location_window = Window.partitionBy(LOCATION)
    share = (F.col("hours") / F.sum("hours").over(location_window)).alias("share")
    return sector_stats.select(
        LOCATION, "sector", "hours", share, "mean_kmh", "max_kmh"
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each location's wind rose from a dataset's raw objects."""
    return wind_by_sector(read_table(spark, data_dir, "raw_objects"))
