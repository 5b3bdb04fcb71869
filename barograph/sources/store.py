"""The forecast store: all data that the ingestion pipeline persists under one storage root."""

import re
from collections.abc import Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from barograph import schemas
from barograph.schemas import ColumnTypes
from barograph.session import new_temp_path, qualify_path
from barograph.sources.journal import JobJournal
from barograph.sources.logs import IngestionLog, ParquetLog
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.raw_zone import RawZone
from barograph.sources.tables import ParquetTable, Table

# The curated table's catalog name, and its directory under the storage root.
CURATED_TABLE = "weather_forecast"
CURATED_FOLDER = "forecast_curated"


class ForecastStore:
    """Provides access to the raw zone, curated table, location config and ingestion log.

    The config and log default to Parquet tables under the root, but alternatives such as database
    tables can be passed in. Nothing is created before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str = CURATED_TABLE,
        config: Table | None = None,
        log: IngestionLog | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.table_name = table_name
        self.raw = RawZone(spark, self.root)
        self.config = config or self.table("ingestion_config", schemas.CONFIG_SCHEMA)
        self.log = log or ParquetLog(spark, f"{self.root}/ingestion_log")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ForecastStore":
        """Create an empty store in the shared temp directory, with unique table names."""
        return cls(
            spark, new_temp_path(spark, "store"), f"{CURATED_TABLE}_{uuid4().hex[:12]}"
        )

    @cached_property
    def curated(self) -> PartitionedTable:
        """The table of hourly temperatures from every capture."""
        return self._curated("", schemas.CURATED_SCHEMA)

    @cached_property
    def curated_wide(self) -> PartitionedTable:
        """The wide version of `curated`, with one column per variable."""
        return self._curated("_wide", schemas.CURATED_WIDE_SCHEMA)

    def table(self, name: str, columns: ColumnTypes | None = None) -> ParquetTable:
        """Return the unpartitioned table in directory `name`."""
        return ParquetTable(self.spark, f"{self.root}/{name}", columns)

    def daily_table(
        self,
        name: str,
        columns: ColumnTypes,
        day_column: str,
        subpartition_by: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return the date-partitioned table in directory `name`, named `<curated>_<name>` in SQL."""
        sql_name = f"{self.table_name}_{re.sub('[^A-Za-z0-9_]', '_', name)}"
        path = f"{self.root}/{name}"
        return PartitionedTable(
            self.spark,
            sql_name,
            path,
            columns,
            [day_column, *subpartition_by],
            [day_column],
        )

    def journal(self, job_name: str) -> JobJournal:
        """Return the job's journal, which persists state so that any later process can rerun it."""
        return JobJournal(self.spark, f"{self.root}/_journal/{job_name}")

    def _curated(self, suffix: str, columns: ColumnTypes) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.table_name + suffix,
            f"{self.root}/{CURATED_FOLDER}{suffix}",
            columns,
            schemas.CURATED_PARTITION_COLUMNS,
            schemas.VALID_DATE_COLUMNS,
        )
