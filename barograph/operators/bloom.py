"""Bloom filter joins that avoid shuffling wide rows when only a few of them match the other table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
# 16 MB. Exceeding its capacity only lets more false positives through to the exact join.
MAX_WORDS = 1 << 21
# Bit offsets within a key's hash of its three bit indices and its word index.
BIT_SHIFTS = (0, 6, 12)
WORD_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes. `table` has one row, an array of `size` words."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, min_words: int = 1) -> "BloomFilter":
        """Build a filter of `key_hash` over `df`, which is read repeatedly and should be a plain scan."""
        size = min(df.count() // KEYS_PER_WORD + min_words, MAX_WORDS)
        zeros_df = df.sparkSession.range(size, numPartitions=1).select(
            "id", F.lit(0).alias("bits")
        )
        masks_df = zeros_df.union(
            df.select(_word_index(key_hash, size), _bit_mask(key_hash))
        )
        words_df = masks_df.groupBy("id").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("id", "bits")))
        return cls(words_df.select(sorted_words["bits"].alias("words")), size)

    def may_contain(self, key_hash: Column) -> Column:
        """Test whether a hash is in the filter, with no false negatives and about 1% false positives."""
        word = F.get(self.table.scalar(), _word_index(key_hash, self.size).cast("int"))
        return word.bitwiseAND(_bit_mask(key_hash)) == _bit_mask(key_hash)

    def for_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a worker-side `may_contain` for arrays of unsigned hashes."""
        words = self.table.toArrow()["words"][0].values.to_numpy().view(np.uint64)
        broadcast_words = self.table.sparkSession.sparkContext.broadcast(words)

        def may_contain(hashes: np.ndarray) -> np.ndarray:
            word = broadcast_words.value[
                (hashes >> WORD_SHIFT) % len(broadcast_words.value)
            ]
            bit1, bit2, bit3 = [word >> (hashes >> shift & 63) for shift in BIT_SHIFTS]
            return (bit1 & bit2 & bit3 & 1).astype(bool)

        return may_contain


def _word_index(key_hash: Column, size: int) -> Column:
    return F.shiftrightunsigned(key_hash, WORD_SHIFT) % size


def _bit_mask(key_hash: Column) -> Column:
    bit_indices = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in BIT_SHIFTS
    ]
    mask1, mask2, mask3 = [
        F.call_function("shiftleft", F.lit(1).cast("long"), i) for i in bit_indices
    ]
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def bloom_filter_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join `df` to `lookup_df`, matching `key` against the first column of `lookup_df`.

    `lookup_df` should be materialized and match few rows of `df`. `how` is inner, left, semi or
    anti. Only rows that pass a Bloom filter of the join keys are shuffled. The other columns of
    `lookup_df` replace those of the same name in `df`.
    """
    if how in ("inner", "left"):
        df = df.drop(*lookup_df.columns[1:])
    join_key = "_" * max(map(len, df.columns + lookup_df.columns)) + "key"
    lookup_df = lookup_df.withColumnRenamed(lookup_df.columns[0], join_key)
    may_match = BloomFilter.of(lookup_df, F.xxhash64(join_key)).may_contain(
        F.xxhash64(key)
    )
    joined_df = (
        df.filter(may_match)
        .withColumn(join_key, key)
        .join(lookup_df, join_key, how)
        .drop(join_key)
    )
    return (
        joined_df.union(_pad_with_null_columns(df.filter(~may_match), joined_df))
        if how in ("left", "anti")
        else joined_df
    )


def _pad_with_null_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    missing_fields = reference_df.schema.fields[len(df.columns) :]
    return df.select(
        "*", *[F.lit(None).cast(field.dataType) for field in missing_fields]
    )
