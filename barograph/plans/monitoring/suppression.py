"""Detect forecast updates that are lost to deduplication.

The digest is the only deduplication key. A forecast that reverts to an earlier payload within the
window, or that another location received first, is dropped even though it is a real update for its
own location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.operators.captures import (
    DEDUP_WINDOW,
    deduplicate_captures,
    select_captures,
    get_valid_documents,
)
from barograph.operators.series import stretches, with_previous_time
from barograph.schemas import LOCATION
from barograph.session import checkpoint
from barograph.sources.dataset import read_table


def find_suppressed_updates(
    config: DataFrame, responses: DataFrame, log: DataFrame, window: int = DEDUP_WINDOW
) -> DataFrame:
    """Find payload changes that ingesting `responses` would never archive for their location.

    Returns one row per streak of identical captures that follows a different payload and is dropped
    entirely, with the time of the next change. This is a dry run, so it is safe to try other values
    of `window`.
    """
    captures = checkpoint(
        select_captures(get_valid_documents(responses)).join(config, LOCATION, "semi")
    )
    accepted = deduplicate_captures(captures, log, window)
    accepted_flags = accepted.select("file_name", F.lit(False).alias("is_dropped"))
    flagged_captures = captures.join(accepted_flags, "file_name", "left").fillna(
        {"is_dropped": True}
    )
    payload_streaks = stretches(
        flagged_captures,
        [LOCATION],
        "captured_at",
        "file_digest",
        lowest=["is_dropped"],
    )
    return (
        with_previous_time(payload_streaks, [LOCATION], "first_time", "earlier_payload")
        .filter("is_dropped AND earlier_payload IS NOT NULL")
        .select(
            LOCATION,
            F.col("first_time").alias("changed_at"),
            F.col("next_time").alias("changed_again_at"),
            "file_digest",
            F.col("length").alias("captures"),
        )
    )


def suppressed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates in a dataset's recorded runs that the 24-hour deduplication window drops."""
    return find_suppressed_updates(
        read_table(spark, data_dir, "ingestion_config"),
        read_table(spark, data_dir, "fetch_responses"),
        read_table(spark, data_dir, "ingestion_log"),
    )
