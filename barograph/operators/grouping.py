"""Helpers for partition sizing, first-row and minimum aggregations, and content fingerprints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.utc import from_micros

ROWS_PER_TASK = 500_000
# Spark buffers shuffles with more partitions than this, so partitions grow to ten times their
# target size before the count is raised further.
_BYPASS_MERGE_THRESHOLD = 200


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Repartition by `keys`, sized by row count, ahead of an aggregation that merges few rows.

    Otherwise Spark would first aggregate each input split in memory. Splits are sized by compressed
    bytes and can hold tens of millions of rows. `df` is counted, so it should be a plain scan.
    """
    spark = df.sparkSession
    target_partitions = -(-df.count() // (rows_per_task or ROWS_PER_TASK))
    n_partitions = max(
        min(target_partitions, _BYPASS_MERGE_THRESHOLD),
        target_partitions // 10,
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group, using an aggregate to reduce hot keys before the shuffle."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    first_df = df.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *other_columns)).alias("_first")
    )
    return first_df.select(*keys, "_first.*").select(*df.columns)


def get_min_timestamp(df: DataFrame, time: str) -> datetime | None:
    """Return the minimum of a timestamp column in UTC, regardless of the system time zone."""
    min_row = (
        df.select(F.unix_micros(time).alias("micros"))
        .dropna()
        .orderBy("micros")
        .first()
    )
    return min_row and from_micros(min_row.micros)


def compute_fingerprint(df: DataFrame, *columns: str) -> str:
    """Return a short fingerprint of the given columns' contents, independent of row order."""
    row_hash = F.xxhash64(*columns).cast("decimal(38,0)")
    row_count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{checksum}"
