"""Payload digests, duplicate detection and raw archive writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.digest import digest_of
from barograph.functions.keys import build_object_key, extract_key_file_name
from barograph.operators.captures import (
    select_captures,
    select_documents_to_archive,
    flag_duplicates,
    get_valid_documents,
    build_archive_objects,
)
from barograph.operators.grouping import first_per_group
from barograph.schemas import LOCATION
from barograph.session import Scratch, new_temp_path, stage
from barograph.sources.dataset import read_table
from barograph.sources.raw_zone import RawZone


def digest_responses(responses: DataFrame) -> DataFrame:
    """Return the digest and canonical size of each valid response."""
    payload_size = F.octet_length("payload").cast("bigint").alias("canonical_bytes")
    return (
        get_valid_documents(responses)
        .select("response_id", payload_size, "file_digest")
        .distinct()
    )


def payload_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payload digests of a dataset's responses."""
    return digest_responses(read_table(spark, data_dir, "fetch_responses"))


def duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate captures against the stored ingestion log, as a dry run."""
    captures = select_captures(
        get_valid_documents(read_table(spark, data_dir, "fetch_responses"))
    )
    flagged = flag_duplicates(captures, read_table(spark, data_dir, "ingestion_log"))
    return flagged.drop(LOCATION, "captured_at")


def archive_distinct_payloads(zone: RawZone, responses: DataFrame) -> DataFrame:
    """Archive each payload's earliest capture, ignoring the ingestion log, and return the keys."""
    with Scratch(zone.spark, "documents") as scratch:
        documents = scratch.stage(select_documents_to_archive(responses))
        earliest = first_per_group(
            select_captures(documents), ["file_digest"], ["captured_at", "file_name"]
        )
        earliest = stage(earliest, "captures")
        zone.write(build_archive_objects(documents, earliest))
    return earliest.select(
        build_object_key(LOCATION, "captured_at").alias("object_key")
    )


def raw_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a dataset's responses over its existing raw objects and list the stored files."""
    objects = read_table(spark, data_dir, "raw_objects")
    zone = RawZone(spark, new_temp_path(spark, "raw"))
    zone.write(objects)
    archived_keys = archive_distinct_payloads(
        zone, read_table(spark, data_dir, "fetch_responses")
    )

    stored_digests = zone.scan(prefix="").select(
        "object_key", digest_of("payload").alias("file_digest")
    )
    # Stage this step so that payloads are sent to the Python workers in small batches.
    stored_digests = stage(stored_digests, "digests")
    action = first_matching_label(
        {"kept": F.isnull("is_archived"), "replaced": F.col("existed")}, "added"
    )
    return (
        stored_digests.join(
            archived_keys.withColumn("is_archived", F.lit(True)), "object_key", "left"
        )
        .join(
            objects.select("object_key", F.lit(True).alias("existed")),
            "object_key",
            "left",
        )
        .select(
            "object_key",
            extract_key_file_name("object_key").alias("file_name"),
            action.alias("action"),
            "file_digest",
        )
    )
