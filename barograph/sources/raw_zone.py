"""The raw zone: one JSON file per capture, at an exact object key.

Object keys are treated as data and stay in DataFrames. Executors do all listing, reading and writing.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.keys import RAW_PREFIX, build_object_uri
from barograph.session import qualify_path, stage
from barograph.sources.file_jobs import (
    RecordBatches,
    concurrent_map,
    run_tasks,
    repartition_for_io,
    list_tree,
)
from barograph.sources.long_names import KeyedFolder

_FILES_PER_BATCH = 256


def _is_canonical_key(key: str | None) -> bool:
    """Return whether the key is a normalized relative path, mapping to a unique file under the root."""
    return bool(key) and "\0" not in key and not {"", ".", ".."} & set(key.split("/"))


def _write_files(root: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder = KeyedFolder(root)

    def write_object(key: str, payload: bytes) -> None:
        if not _is_canonical_key(key):
            raise ValueError(
                f"Object key {key!r} can't be stored as a file under {root}."
            )
        folder.write(key, payload)

    for batch in batches:
        concurrent_map(
            write_object, batch["object_key"].to_pylist(), batch["payload"].to_pylist()
        )
        yield batch.select(["object_key"])


def _read_files(root: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder = KeyedFolder(root)
    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            keys = chunk["object_key"].to_pylist()
            payloads = concurrent_map(
                lambda key: folder.read(key) if _is_canonical_key(key) else None, keys
            )
            yield chunk.append_column("payload", pa.array(payloads, pa.binary()))


class RawZone:
    """Reads, writes and lists the objects under a storage root, such as a bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def write(self, objects_df: DataFrame) -> None:
        """Write each `payload` to its `object_key`.

        Existing objects are fully overwritten, so task and job retries are idempotent.
        """
        files_df = repartition_for_io(
            objects_df.select("object_key", F.col("payload").cast("binary")),
            "object_key",
        )
        run_tasks(
            files_df.mapInArrow(partial(_write_files, self.root), "object_key string")
        )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Add the `payload` stored at each `object_key`, and its URI as `raw_object_uri`.

        Keys with no matching object are dropped. Invalid UTF-8 is read as an empty string, which no
        downstream step treats as a valid document.
        """
        schema = keys_df.withColumn("payload", F.lit(None).cast("binary")).schema
        files_df = repartition_for_io(keys_df, "object_key").mapInArrow(
            partial(_read_files, self.root), schema
        )
        payload_text = F.coalesce(
            F.try_validate_utf8(F.col("payload").cast("string")), F.lit("")
        )
        return files_df.filter(F.isnotnull("payload")).withColumns(
            {
                "payload": payload_text,
                "raw_object_uri": build_object_uri(F.lit(self.root)),
            }
        )

    def keys(self, prefix: str = RAW_PREFIX) -> DataFrame:
        """List the `object_key` and `stored_at` of every object under `prefix`, even empty ones."""
        # Distribute the listing by location and then by day. Each day is listed in a single call.
        strides = (1, 3, None) if prefix else (1, 1, 3, None)
        entries_df = list_tree(
            self.spark, partial(KeyedFolder, self.root), prefix, strides
        )
        files_df = entries_df.filter("is_file").select(
            F.col("name").alias("object_key"), "stored_at"
        )
        # Materialize the listing, or Spark estimates its size from the one-row seed and may broadcast it.
        return stage(files_df, "listing")

    def scan(self, prefix: str = RAW_PREFIX) -> DataFrame:
        """Read every object under `prefix` as `object_key`, `stored_at` and `payload`."""
        return self.read(self.keys(prefix)).drop("raw_object_uri")
