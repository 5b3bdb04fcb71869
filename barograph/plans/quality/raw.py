"""Inventory and validation of the objects in the raw zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import any_of, first_matching_label
from barograph.functions.documents import count_non_null, hourly_units
from barograph.functions.keys import build_lineage_columns
from barograph.functions.utc import parse_valid_time
from barograph.operators.flatten import parse_objects, parse_valid_documents
from barograph.operators.requests import get_configured_locations
from barograph.schemas import CAPTURE_TIME, LOCATION, MEASURES, SOURCE_FILE, VARIABLES
from barograph.session import stage
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore
from barograph.sources.tables import ParquetTable

# The units implied by the curated column names, in the provider's notation.
CURATED_UNITS = {
    "temperature_2m": "°C",
    "relative_humidity_2m": "%",
    "precipitation": "mm",
    "wind_speed_10m": "km/h",
    "pressure_msl": "hPa",
}


def inventory(objects: DataFrame) -> DataFrame:
    """Return each object's size and the lineage in its key. A missing location becomes an empty string."""
    with_lineage = objects.withColumns(build_lineage_columns("object_key")).fillna(
        {LOCATION: ""}
    )
    size_bytes = F.octet_length("payload").cast("bigint").alias("size_bytes")
    return with_lineage.select(
        "object_key", SOURCE_FILE, LOCATION, CAPTURE_TIME, size_bytes
    )


def raw_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory of a dataset's raw objects."""
    return inventory(read_table(spark, data_dir, "raw_objects"))


def validate_objects(objects: DataFrame) -> DataFrame:
    """Add each object's `status` (its first failed check, or `ok`) and `hour_count`."""
    hour_count = F.coalesce(F.array_size("time"), F.lit(0))
    failure_conditions = {
        "not_json": ~F.col("is_object"),
        "wrong_type": ~F.col("is_readable"),
        "no_hours": hour_count == 0,
        "no_temperature": F.coalesce(count_non_null("temperature_2m"), F.lit(0)) == 0,
        "length_mismatch": any_of(
            F.array_size(name) != hour_count for name in VARIABLES
        ),
        "bad_time": count_non_null("valid_times") < hour_count,
        "repeated_time": F.array_size(F.array_distinct("valid_times")) < hour_count,
        "bad_key": F.isnull(LOCATION) | F.isnull(CAPTURE_TIME),
    }
    parsed = parse_objects(objects).withColumn(
        "valid_times", F.transform("time", parse_valid_time)
    )
    return parsed.select(
        *objects.columns,
        first_matching_label(failure_conditions, "ok").alias("status"),
        F.when(F.col("is_readable"), hour_count).alias("hour_count"),
    )


def quarantine_objects(objects: DataFrame, quarantine_table: ParquetTable) -> DataFrame:
    """Overwrite `quarantine_table` with the invalid objects and return the status of every object."""
    is_invalid = F.col("status") != "ok"
    payload = F.when(is_invalid, F.col("payload")).alias("payload")
    validation_results = stage(
        validate_objects(objects).select("object_key", payload, "status", "hour_count"),
        "verdicts",
    )
    quarantine_table.replace(validation_results.filter(is_invalid).drop("hour_count"))
    return validation_results.drop("payload")


def raw_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dataset's raw objects."""
    quarantine_table = ForecastStore.scratch(spark).table("raw_quarantine")
    return quarantine_objects(
        read_table(spark, data_dir, "raw_objects"), quarantine_table
    )


def _explode_variables(**fields: dict[str, Column]) -> Column:
    """Return a generator expression that emits one row per `variable`, with a column for each field."""
    structs = [
        F.struct(
            F.lit(variable).alias("variable"),
            *[values[variable].alias(field) for field, values in fields.items()],
        )
        for variable in VARIABLES
    ]
    return F.inline(F.array(*structs))


def _value_counts() -> dict[str, Column]:
    return {name: count_non_null(name) for name in VARIABLES}


def name_measures(objects: DataFrame) -> DataFrame:
    """Map each delivered measure to its curated column, or keep its source label if the unit differs."""
    units = {name: F.col("units")[name] for name in VARIABLES}
    measures = (
        parse_valid_documents(objects)
        .withColumn("units", hourly_units("payload"))
        .select(
            "object_key", _explode_variables(unit=units, value_count=_value_counts())
        )
    )
    source_label = F.coalesce(
        F.concat("variable", F.lit(" ("), "unit", F.lit(")")), "variable"
    )
    rename_map = {
        f"{name} ({unit})": MEASURES[name] for name, unit in CURATED_UNITS.items()
    }
    curated_name = F.coalesce(
        *[F.when(source_label == old, new) for old, new in rename_map.items()]
    )
    return measures.filter(F.isnotnull("value_count")).select(
        "object_key",
        "variable",
        source_label.alias("source_label"),
        F.coalesce(curated_name, source_label).alias("column_name"),
        curated_name.isNotNull().alias("is_renamed"),
        "value_count",
    )


def unit_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the measures in a dataset's raw objects to column names based on their units."""
    return name_measures(read_table(spark, data_dir, "raw_objects"))


def compare_variables(config: DataFrame, objects: DataFrame) -> DataFrame:
    """Report, per location and variable, whether it is requested and how many documents contain it."""
    delivered = (
        parse_valid_documents(objects)
        .select(LOCATION, _explode_variables(value_count=_value_counts()))
        .groupBy(LOCATION, "variable")
        .agg(
            F.count("*").alias("document_count"),
            F.count_if(F.col("value_count") > 0).alias("delivered_count"),
            F.sum("value_count").alias("value_count"),
        )
    )
    requested_flags = {name: F.col(name) for name in VARIABLES}
    requested = get_configured_locations(config).select(
        LOCATION, _explode_variables(requested=requested_flags)
    )
    has_shortfall = F.col("requested") & (
        F.col("delivered_count") < F.col("document_count")
    )
    joined = requested.join(delivered, [LOCATION, "variable"], "left").fillna(0)
    return joined.withColumn("has_shortfall", has_shortfall)


def variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a dataset's configured variables with those present in its raw objects."""
    config = read_table(spark, data_dir, "ingestion_config")
    return compare_variables(config, read_table(spark, data_dir, "raw_objects"))
