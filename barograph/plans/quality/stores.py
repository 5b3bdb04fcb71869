"""Reconcile the log, raw zone and curated table, which are written sequentially and can diverge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.digest import digest_of
from barograph.functions.keys import extract_key_file_name
from barograph.operators.joins import salted_join
from barograph.schemas import SOURCE_FILE
from barograph.session import stage
from barograph.sources.dataset import read_table


def reconcile(log: DataFrame, objects: DataFrame, curated: DataFrame) -> DataFrame:
    """Classify every file name found in any store as `unlogged`, `loaded`, `waiting` or `lost`."""
    presence_flag = F.lit(True)
    raw_files = objects.select(
        extract_key_file_name("object_key").alias("file_name"),
        presence_flag.alias("raw"),
    )
    curated_files = curated.select(
        F.col(SOURCE_FILE).alias("file_name"), presence_flag.alias("curated")
    )
    status_conditions = {
        "unlogged": F.isnull("logged_at"),
        "loaded": F.col("curated_rows") > 0,
        "waiting": F.col("raw_copies") > 0,
    }
    return (
        log.select("file_name", "meta_created_at")
        .unionByName(raw_files, allowMissingColumns=True)
        .unionByName(curated_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.min("meta_created_at").alias("logged_at"),
            F.count("raw").alias("raw_copies"),
            F.count("curated").alias("curated_rows"),
        )
        .withColumn("status", first_matching_label(status_conditions, "lost"))
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's ingestion log, raw objects and curated rows."""
    return reconcile(
        read_table(spark, data_dir, "ingestion_log"),
        read_table(spark, data_dir, "raw_objects"),
        read_table(spark, data_dir, "curated_forecasts"),
    )


def audit_digests(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each object's digest with its logged digest to detect corrupted or overwritten files."""
    actual_digests = stage(
        objects.select(
            "object_key",
            extract_key_file_name("object_key").alias("file_name"),
            digest_of("payload").alias("actual_digest"),
        ),
        "digests",
    )
    logged_digests = log.groupBy("file_name").agg(
        F.min_by("file_digest", "id").alias("logged_digest")
    )
    status_conditions = {
        "not_json": F.isnull("actual_digest"),
        "unlogged": F.isnull("logged_digest"),
        "match": F.col("actual_digest") == F.col("logged_digest"),
    }
    return salted_join(
        actual_digests, logged_digests, ["file_name"], "left", spread_by=["object_key"]
    ).select(
        "object_key",
        "actual_digest",
        "logged_digest",
        first_matching_label(status_conditions, "mismatch").alias("status"),
    )


def raw_digest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dataset's raw objects against the digests in its ingestion log."""
    objects = read_table(spark, data_dir, "raw_objects")
    return audit_digests(objects, read_table(spark, data_dir, "ingestion_log"))
