"""Storage backends for the ingestion log that let a run read only the entries relevant to it."""

import json
from collections.abc import Collection
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.keys import extract_file_name_day
from barograph.functions.utc import timestamp_literal, utc_date
from barograph.schemas import LOG_SCHEMA, to_ddl
from barograph.session import qualify_path, get_writer_options
from barograph.sources.files import Folder
from barograph.sources.tables import JdbcTable, Table, empty_dataframe

_PARTITION_COLUMNS = {"logged_on": "date", "captured_on": "int"}
# High-water mark: the max id and the day it was logged. If empty, `read_slice` reads the whole log.
_MAX_ID_FILE = "_highest_id"


class IngestionLog(Table, Protocol):
    """Interface for ingestion log backends."""

    def read_slice(
        self, logged_since: datetime | None, capture_days: Collection[int]
    ) -> DataFrame:
        """Read at least the entry with the max id, the entries logged since `logged_since` (if
        given), and the entries whose `extract_file_name_day` is in `capture_days`."""


class ParquetLog:
    """An ingestion log in Parquet, partitioned by log date and the capture day in the file name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._folder = Folder(self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the log. Later writes don't affect the returned DataFrame."""
        return self._partitioned().select(*LOG_SCHEMA)

    def read_slice(
        self, logged_since: datetime | None, capture_days: Collection[int]
    ) -> DataFrame:
        """Read the partitions that contain the slice, pruning all others."""
        _, max_id_day = self._noted_highest() or (None, "0001-01-01")
        start_date = F.lit(max_id_day).cast("date")
        if logged_since is not None:
            start_date = F.least(start_date, utc_date(timestamp_literal(logged_since)))
        partition_filter = (F.col("logged_on") >= start_date) | F.col(
            "captured_on"
        ).isin(list(capture_days))
        return self._partitioned().filter(partition_filter).select(*LOG_SCHEMA)

    def append(self, df: DataFrame) -> None:
        """Append entries and update the high-water mark."""
        typed_df = df.selectExpr(
            *[f"CAST({name} AS {data_type})" for name, data_type in LOG_SCHEMA.items()]
        )
        df = typed_df.withColumns(
            {
                "logged_on": utc_date("meta_created_at"),
                "captured_on": extract_file_name_day(),
            }
        )
        if not (high_water_mark := _get_max_id_and_day(df)):
            return
        high_water_mark = max(
            high_water_mark,
            self._noted_highest() or _get_max_id_and_day(self._partitioned()),
        )
        self._folder.write(_MAX_ID_FILE, b"")
        writer = df.hint("rebalance", *_PARTITION_COLUMNS).write.options(
            **get_writer_options()
        )
        writer.parquet(self.path, mode="append", partitionBy=list(_PARTITION_COLUMNS))
        self._folder.write(_MAX_ID_FILE, json.dumps(high_water_mark).encode())

    def _partitioned(self) -> DataFrame:
        """Read the log with its partition columns.

        Unpartitioned files in the root directory, e.g. from an import, are part of every slice.
        """
        names = self._folder.entries()
        df = empty_dataframe(self.spark, LOG_SCHEMA | _PARTITION_COLUMNS)
        if any(name.startswith("logged_on=") for name in names):
            reader = self.spark.read.schema(
                to_ddl(LOG_SCHEMA | _PARTITION_COLUMNS)
            ).option("basePath", self.path)
            df = reader.parquet(f"{self.path}/logged_on=*")
        if any(name.endswith(".parquet") for name in names):
            unpartitioned_df = self.spark.read.schema(to_ddl(LOG_SCHEMA)).parquet(
                f"{self.path}/*.parquet"
            )
            df = df.union(unpartitioned_df.selectExpr("*", "DATE '9999-12-31'", "0"))
        return df

    def _noted_highest(self) -> list:
        return json.loads(self._folder.read(_MAX_ID_FILE) or "[]")


def _get_max_id_and_day(entries: DataFrame) -> list:
    """Return the max id and the day it was logged, or an empty list if there are no entries."""
    ids_and_days = entries.select("id", F.col("logged_on").cast("string"))
    return list(ids_and_days.orderBy(F.desc("id")).first() or ())


class JdbcLog(JdbcTable):
    """An ingestion log in a database table, accessed over JDBC."""

    def read_slice(
        self, logged_since: datetime | None, capture_days: Collection[int]
    ) -> DataFrame:
        """Read the slice, pushing the filter down to the database."""
        conditions = [f"id = (SELECT MAX(id) FROM {self.name})"]
        if logged_since is not None:
            # The literal is interpreted in the database's time zone, so start a day early.
            lower_bound = logged_since - timedelta(days=1)
            conditions.append(
                f"meta_created_at >= TIMESTAMP '{lower_bound:%Y-%m-%d %H:%M:%S}'"
            )
        for day in sorted(capture_days):
            conditions.append(
                f"file_name LIKE '%{day:08d}____.json'" if day else "1 = 1"
            )
        return self.read(where=" OR ".join(conditions))
