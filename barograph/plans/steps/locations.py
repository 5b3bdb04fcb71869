"""Steps that read the location config and validate config submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.numbers import parse_coordinate
from barograph.operators.constraints import (
    broken_rules,
    key_conflicts,
    required,
    with_identity,
)
from barograph.operators.requests import format_requested_variables
from barograph.plans.locations.config import REQUIRED_COLUMNS
from barograph.schemas import COORDINATES, LOCATION, VARIABLES
from barograph.sources.dataset import read_table


def config_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the config columns a run needs: location name, coordinates and variable flags."""
    config = read_table(spark, data_dir, "ingestion_config")
    return config.select(LOCATION, *COORDINATES, *VARIABLES)


def enabled_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of variables requested for each location."""
    return config_scan(spark, data_dir).select(
        LOCATION, format_requested_variables().alias("hourly")
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NOT NULL constraint violations of each submission."""
    submissions = read_table(spark, data_dir, "config_submissions").distinct()
    return submissions.select(
        "submission_id", F.inline(broken_rules(required(REQUIRED_COLUMNS)))
    )


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names that are duplicated across submissions or already in the config."""
    submissions = read_table(spark, data_dir, "config_submissions")
    submitted_names = submissions.select("submission_id", LOCATION).distinct()
    return key_conflicts(
        submitted_names, read_table(spark, data_dir, "ingestion_config"), LOCATION
    )


def coordinate_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's raw coordinates and, where valid, their parsed values."""
    raw_columns = [F.col(name).alias(f"typed_{name}") for name in COORDINATES]
    parsed_columns = [parse_coordinate(name).alias(name) for name in COORDINATES]
    submissions = read_table(spark, data_dir, "config_submissions")
    return submissions.select("submission_id", *raw_columns, *parsed_columns).distinct()


def identity_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and audit timestamps each submission would get if all were accepted."""
    submissions = read_table(spark, data_dir, "config_submissions")
    distinct_submissions = submissions.select(
        "submission_id", "submitted_at"
    ).distinct()
    config = read_table(spark, data_dir, "ingestion_config")
    return with_identity(
        distinct_submissions, config, ["submission_id"], "submitted_at"
    ).drop("submitted_at")
