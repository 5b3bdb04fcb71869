"""Join helpers for skewed or nullable join keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.columns import all_of

ROWS_PER_SALT = 10_000
MAX_SALTS = 4096
# Any key outside the 500 most frequent accounts for less than 0.2% of the rows.
MAX_HOT_KEYS = 500
MAX_BROADCAST_ROWS = 100_000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join on `keys`, salting the hot keys of `left_df` with a hash of its `spread_by` columns.

    `how` is inner, left, semi or anti, and the key types must match on both sides. Adaptive query
    execution (AQE) can't split a skewed join whose right side was just grouped by the same keys,
    which is the usual case here. Only the hot-key rows of `right_df` are replicated, once per salt
    of their key. Detecting hot keys takes one pass over the key columns, so `left_df` should be a
    scan or a checkpoint.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = left_df.groupBy(key_hash.alias("key_hash")).agg(
        F.count("*").alias("size")
    )
    hot_keys = (
        key_counts.filter(F.col("size") > rows_per_salt)
        .orderBy(F.desc("size"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return left_df.join(right_df, list(keys), how)

    # Round salt counts up to a power of two, so any number of hot keys needs at most 12 set lookups.
    hashes_by_salt_count = defaultdict(list)
    for hot_key in hot_keys:
        salt_count = 1 << ((hot_key.size - 1) // rows_per_salt).bit_length()
        hashes_by_salt_count[min(salt_count, MAX_SALTS)].append(hot_key.key_hash)
    salts_per_key = F.coalesce(
        *[
            F.when(key_hash.isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        ],
        F.lit(1),
    )
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), salts_per_key).cast("int")
    )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` has few rows, and a sort-merge join otherwise.

    Intended for narrow, materialized data, whose size in bytes is a poor guide to its row count.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. `how` is inner, left, semi or anti.

    A null-safe join reshuffles both sides, so AQE can split a hot key, even one whose rows are
    all identical.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no null-safe match on `keys` in `right_df`."""
    return null_safe_join(left_df, right_df.select(*keys).distinct(), keys, "anti")
