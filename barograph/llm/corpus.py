"""Helpers for reading corpus tables and identifying their rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory: documents, labels, benchmark or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a non-null key of `doc_id` and text hash that is deterministic across task retries."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))
