"""Lineage of each loaded object: its URI, load job launches, ingestion log entry and row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.keys import build_bucket_uri
from barograph.operators.flatten import parse_objects
from barograph.operators.joins import salted_join
from barograph.plans.ingestion.manifests import split_key_lists
from barograph.schemas import SOURCE_FILE
from barograph.session import Scratch
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore


def record_lineage(
    store: ForecastStore, manifests: DataFrame, ingestion_log: DataFrame
) -> DataFrame:
    """Overwrite the `load_lineage` table with one row per object listed in the manifests.

    A single store represents all buckets, so each URI uses the bucket of the object's first launch.
    """
    manifest_keys = split_key_lists(manifests).drop("key_position").distinct()
    first_launch = F.min(F.struct("launched_at", "manifest_id", "bucket_name"))
    launches = manifest_keys.groupBy("object_key").agg(
        F.count("*").alias("launches"),
        first_launch.manifest_id.alias("first_manifest_id"),
        first_launch.bucket_name.alias("bucket_name"),
    )
    relative_path = F.substr("raw_object_uri", F.lit(len(store.root) + 1))
    hour_count = F.when(
        F.col("is_readable"), F.array_size(F.arrays_zip("time", "temperature_2m"))
    )
    objects = parse_objects(store.raw.read(launches)).select(
        "object_key",
        F.concat(build_bucket_uri(), relative_path).alias("raw_object_uri"),
        SOURCE_FILE,
        "launches",
        "first_manifest_id",
        F.coalesce(hour_count, F.lit(0)).cast("bigint").alias("temperature_rows"),
    )
    log_ids = ingestion_log.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(
        F.min("id").alias("log_id")
    )
    *metadata_cols, row_count_col = objects.columns
    with Scratch(store.spark, "lineage") as scratch:
        objects = scratch.stage(objects)
        lineage = salted_join(
            objects, log_ids, [SOURCE_FILE], "left", spread_by=["object_key"]
        )
        return store.table("load_lineage").replace(
            lineage.select(*metadata_cols, "log_id", row_count_col)
        )


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's raw objects to files and record lineage for those in its manifests."""
    store = ForecastStore.scratch(spark)
    store.raw.write(read_table(spark, data_dir, "raw_objects"))
    manifests = read_table(spark, data_dir, "load_manifests")
    return record_lineage(
        store, manifests, read_table(spark, data_dir, "ingestion_log")
    )
