"""Insert and upsert submitted locations, enforcing the config table's constraints.

Coordinates only have to fit the column type; latitude 95 is accepted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.numbers import is_decimal_number, parse_coordinate
from barograph.operators.constraints import (
    broken_rules,
    key_conflicts,
    required,
    with_identity,
)
from barograph.operators.joins import salted_join
from barograph.schemas import CONFIG_SCHEMA, COORDINATES, LOCATION, VARIABLES
from barograph.session import checkpoint
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore
from barograph.sources.tables import ParquetTable, Table

SETTING_COLUMNS = (*COORDINATES, *VARIABLES)
REQUIRED_COLUMNS = (LOCATION, *SETTING_COLUMNS)


def row_level_violations() -> Column:
    """Return an array of a submission's constraint violations that don't depend on other rows."""
    rules = required(REQUIRED_COLUMNS)
    for name in COORDINATES:
        rules.append((name, "not_number", ~is_decimal_number(name)))
        rules.append(
            (
                name,
                "overflow",
                is_decimal_number(name) & parse_coordinate(name).isNull(),
            )
        )
    return broken_rules(rules)


def with_typed_coordinates(submissions: DataFrame) -> DataFrame:
    """Parse the submitted coordinates into the config table's column type."""
    return submissions.withColumns(
        {name: parse_coordinate(name) for name in COORDINATES}
    )


def _collect_violations(submissions: DataFrame, config: DataFrame) -> DataFrame:
    id_columns = ["submission_id", "batch_id"]
    submitted_names = submissions.filter(F.isnotnull(LOCATION)).select(
        *id_columns, LOCATION
    )
    conflicts = key_conflicts(submitted_names, config, LOCATION)
    uniqueness_violations = broken_rules(
        [
            (LOCATION, "repeated", F.col("new_rows") > 1),
            (LOCATION, "exists", F.col("stored_rows") > 0),
        ]
    )
    conflicting_rows = salted_join(
        submitted_names, conflicts, [LOCATION], spread_by=["submission_id"]
    )
    return submissions.select(
        *id_columns, F.inline(row_level_violations())
    ).unionByName(conflicting_rows.select(*id_columns, F.inline(uniqueness_violations)))


def find_violations(submissions: DataFrame, config: DataFrame) -> DataFrame:
    """Return one row per submission, column and rule that an insert would violate."""
    return _collect_violations(checkpoint(submissions.distinct()), config)


def config_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constraint violations in a dataset's submissions."""
    submissions = read_table(spark, data_dir, "config_submissions")
    return find_violations(submissions, read_table(spark, data_dir, "ingestion_config"))


def insert_batches(
    config: Table, submissions: DataFrame, rejections: ParquetTable
) -> DataFrame:
    """Insert each batch of submissions that has no violations, like a SQL INSERT statement.

    Other batches are rejected entirely. The reasons are written to `rejections` and returned.
    """
    existing = config.read()
    submissions = checkpoint(submissions.distinct())
    reasons = rejections.replace(
        _collect_violations(submissions, existing)
        .groupBy("batch_id", "column_name", "rule")
        .agg(
            F.count("*").alias("submissions"),
            F.min("submission_id").alias("first_submission_id"),
        )
    )
    rejected_ids = reasons.select("batch_id")
    accepted = salted_join(
        submissions, rejected_ids, ["batch_id"], "anti", spread_by=["submission_id"]
    )
    accepted = with_typed_coordinates(accepted)
    new_rows = with_identity(accepted, existing, ["submission_id"], "submitted_at")
    if not new_rows.isEmpty():
        config.append(new_rows.select(*CONFIG_SCHEMA))
    return reasons


def config_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a dataset's submissions and return the resulting config table."""
    store = ForecastStore.scratch(spark)
    store.config.append(read_table(spark, data_dir, "ingestion_config"))
    submissions = read_table(spark, data_dir, "config_submissions")
    insert_batches(store.config, submissions, store.table("config_refusals"))
    return store.config.read()


def merge_submissions(
    config: ParquetTable, submissions: DataFrame, quarantine: ParquetTable
) -> DataFrame:
    """Upsert each location's latest valid submission, updating a row only if it is older.

    Invalid submissions are written to `quarantine` with their violations. Returns the `id` and
    `action` of the rows that were inserted or updated.
    """
    validated = submissions.withColumn("faults", row_level_violations())
    quarantine.replace(validated.filter(F.size("faults") > 0).distinct())

    existing = config.read()
    submitted_at = F.col("submitted_at")
    action_conditions = {
        "inserted": F.isnull("id"),
        "updated": submitted_at > F.col("meta_updated_at"),
    }
    changes = checkpoint(
        with_typed_coordinates(validated.filter(F.size("faults") == 0))
        .groupBy(LOCATION)
        .agg(
            F.max(F.struct("submitted_at", "submission_id", *SETTING_COLUMNS)).alias(
                "last"
            )
        )
        .select(LOCATION, "last.*")
        .join(existing.drop(*SETTING_COLUMNS), LOCATION, "left")
        .withColumn("action", first_matching_label(action_conditions, "kept"))
    )
    updated = changes.filter("action = 'updated'").withColumn(
        "meta_updated_at", submitted_at
    )
    inserted = with_identity(
        changes.filter("action = 'inserted'").drop("id"),
        existing,
        ["submission_id"],
        "submitted_at",
    )
    upserted = updated.unionByName(inserted)
    if not upserted.isEmpty():
        config.replace(
            existing.join(updated, "id", "anti").unionByName(
                upserted.select(*CONFIG_SCHEMA)
            )
        )
    return upserted.select("id", "action")


def config_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a dataset's submissions and return the config table with each row's action."""
    store = ForecastStore.scratch(spark)
    config = store.table("ingestion_config", CONFIG_SCHEMA)
    config.append(read_table(spark, data_dir, "ingestion_config"))
    submissions = read_table(spark, data_dir, "config_submissions")
    actions = merge_submissions(config, submissions, store.table("config_quarantine"))
    return config.read().join(actions, "id", "left").fillna({"action": "kept"})
