"""Flatten raw objects into hourly rows using only narrow transformations and no Python UDFs."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.columns import evaluate_once
from barograph.functions.documents import is_readable, parse_document
from barograph.functions.keys import build_lineage_columns
from barograph.functions.utc import build_calendar_columns, parse_valid_time
from barograph.schemas import (
    CURATED_SCHEMA,
    CURATED_WIDE_SCHEMA,
    MEASURES,
    VALID_TIME,
    VARIABLES,
)


def parse_objects(objects_df: DataFrame) -> DataFrame:
    """Parse each `payload` and `object_key` without dropping any rows.

    Adds `is_object`, `is_readable`, a `time` array, one array per variable, and the file name,
    location and capture time from the key. The arrays are only meaningful if `is_readable` is true.
    """
    document = F.col("_document")
    parsed_df = objects_df.withColumn(
        "_document", evaluate_once(parse_document("payload"))
    )
    return parsed_df.withColumns(
        {
            "is_object": document.isNotNull(),
            "is_readable": is_readable(document, "payload"),
            **{name: document.hourly[name] for name in ("time", *VARIABLES)},
            **build_lineage_columns("object_key"),
        }
    ).drop("_document")


def parse_valid_documents(objects_df: DataFrame) -> DataFrame:
    """Apply `parse_objects` and drop objects that don't conform to the forecast schema."""
    return (
        parse_objects(objects_df).filter("is_readable").drop("is_object", "is_readable")
    )


def zip_hourly_arrays(variables: Sequence[str]) -> Column:
    """Zip `time` with the variable arrays, padding short or missing arrays with nulls."""
    return F.arrays_zip(
        *[F.coalesce(name, F.array()).alias(name) for name in ("time", *variables)]
    )


def explode_hours(documents_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Explode the zipped arrays into one row per `position`, with its values and valid time."""
    other_columns = [
        name for name in documents_df.columns if name not in ("time", *VARIABLES)
    ]
    exploded = F.posexplode(zip_hourly_arrays(variables)).alias("position", "hour")
    hourly_df = documents_df.select(*other_columns, exploded)
    return hourly_df.select(
        *other_columns,
        "position",
        "hour.*",
        parse_valid_time("hour.time").alias(VALID_TIME)
    )


def filter_with_temperatures(documents_df: DataFrame) -> DataFrame:
    """Keep documents that have both a time array and a temperature array."""
    return documents_df.filter(F.isnotnull("time") & F.isnotnull("temperature_2m"))


def _build_curated_rows(documents_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    hourly_df = explode_hours(documents_df, variables)
    return hourly_df.withColumns(build_calendar_columns(VALID_TIME)).withColumnsRenamed(
        MEASURES
    )


def flatten_temperatures(
    documents_df: DataFrame, columns: Collection[str] = tuple(CURATED_SCHEMA)
) -> DataFrame:
    """Flatten valid documents into curated rows, skipping those without times or temperatures.

    `columns` may include additional measures. They are populated but never add rows.
    """
    n_hours = F.greatest(F.size("time"), F.size("temperature_2m"))
    temperature, *other_variables = get_variables_for_columns(columns)
    truncated_df = filter_with_temperatures(documents_df).withColumns(
        {v: F.slice(v, 1, n_hours) for v in other_variables}
    )
    return _build_curated_rows(truncated_df, [temperature, *other_variables]).select(
        *columns
    )


def get_variables_for_columns(columns: Collection[str]) -> list[str]:
    """Return the source variables of the measures in the given curated columns."""
    return [variable for variable, measure in MEASURES.items() if measure in columns]


def flatten_all_variables(documents_df: DataFrame) -> DataFrame:
    """Flatten valid documents into wide curated rows. Missing variables are null."""
    return _build_curated_rows(
        documents_df.filter(F.isnotnull("time")), VARIABLES
    ).select(*CURATED_WIDE_SCHEMA)
