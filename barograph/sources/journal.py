"""Durable checkpoints that let an interrupted job resume when it is rerun."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barograph.session import Scratch, through_parquet
from barograph.sources.files import Folder

_RESULT_NAME = "result"


class JobJournal:
    """Named checkpoints of a job, stored in a directory that outlives the process.

    Each attempt writes tables to its own scratch directories and commits a table by writing a
    small marker file next to it. Every attempt reads the markers of all attempts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(path)
        self._steps = Scratch(spark, "steps", path)

    def pin(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpoint `name`, calling `compute` to create it only if it is missing."""
        existing_df = self._find(name)
        return (
            self._store(name, compute(), self._steps)
            if existing_df is None
            else existing_df
        )

    def result(self) -> DataFrame | None:
        """Return the job's final result, or None if the job hasn't completed."""
        return self._find(_RESULT_NAME)

    def conclude(self, result_df: DataFrame) -> DataFrame:
        """Commit the job's final result and delete this attempt's intermediate checkpoints."""
        result_df = self._store(
            _RESULT_NAME, result_df, Scratch(self._spark, _RESULT_NAME, self._path)
        )
        self._steps.release()
        return result_df

    def abandon(self) -> None:
        """Invalidate the checkpoints of a job that made no changes, so that a rerun starts over."""
        self._steps.release()
        for marker in self._notes():
            self._folder.write(marker, b"")

    def _store(self, name: str, df: DataFrame, scratch: Scratch) -> DataFrame:
        path = scratch.new_path()
        materialized_df = through_parquet(df, path)
        marker = f"{path.removeprefix(self._path + '/')}.{name}.pinned"
        self._folder.write(marker, materialized_df.schema.json().encode())
        return materialized_df

    def _find(self, name: str) -> DataFrame | None:
        for marker in self._notes():
            table_dir = marker.removesuffix(f".{name}.pinned")
            if table_dir != marker and (schema_json := self._folder.read(marker)):
                reader = self._spark.read.schema(
                    StructType.fromJson(json.loads(schema_json))
                )
                return reader.parquet(f"{self._path}/{table_dir}")
        return None

    def _notes(self) -> list[str]:
        listings = map(self._folder.entries, self._folder.entries())
        return [
            name for listing in listings for name in listing if name.endswith(".pinned")
        ]
