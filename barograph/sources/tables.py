"""Unpartitioned Parquet and JDBC tables, used for the location config and reports."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from barograph.schemas import ColumnTypes, to_ddl
from barograph.session import qualify_path, through_parquet
from barograph.sources.files import Folder
from barograph.sources.revisions import TableRevisions


class Table(Protocol):
    """The interface that the ingestion pipeline requires of its config and log tables."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows."""


def empty_dataframe(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


class ParquetTable:
    """A directory of Parquet files that supports atomic appends and overwrites.

    Without `columns`, the schema is taken from the data written to the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: ColumnTypes | None = None
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.columns = columns
        self._revisions = TableRevisions(self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes don't affect it."""
        folder = self._current_folder()
        if self.columns is None:
            return self.spark.read.parquet(folder)
        if not Folder(folder).entries():
            return empty_dataframe(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(folder)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically, so readers never see a partial write, even after a failure.

        Spark's own append publishes files one by one, so this rewrites the whole table. That suits
        the config; use a `PartitionedTable` for data that keeps growing.
        """
        self.replace(self.read().unionByName(self._typed(df)))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from it, and read the result back."""
        df = self._typed(df)
        with self._revisions.begin() as revision:
            return through_parquet(df, f"{self._revisions.path}/{revision}")

    def _typed(self, df: DataFrame) -> DataFrame:
        if self.columns is None:
            return df
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type})"
                for name, data_type in self.columns.items()
            ]
        )

    def _current_folder(self) -> str:
        latest_revision = next(self._revisions.committed(), None)
        return (
            self.path
            if latest_revision is None
            else f"{self._revisions.path}/{latest_revision}"
        )


class JdbcTable:
    """A database table with a numeric `id` column.

    `options` are Spark's JDBC options, including `url` and credentials. `generated` lists the
    database-generated columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: ColumnTypes,
        options: dict[str, str],
        generated: Sequence[str] = ("id",),
        connections: int = 8,
    ):
        self.spark = spark
        self.name = name
        self.columns = columns
        self.options = options
        self.generated = generated
        self.connections = connections

    def read(self, where: str | None = None) -> DataFrame:
        """Read the table over parallel connections, range-partitioned by `id`. Filters are pushed down.

        `where` is a predicate in the database's SQL dialect.
        """
        source = (
            f"(SELECT * FROM {self.name} WHERE {where}) selected"
            if where
            else self.name
        )
        bounds_query = f"SELECT MIN(id) AS low, MAX(id) AS high FROM {source}"
        min_id, max_id = self._load(query=bounds_query).first()
        return self._load(
            dbtable=source,
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + 1,
            numPartitions=self.connections,
            fetchsize=10_000,
        ).select(*self.columns)

    def append(self, df: DataFrame) -> None:
        """Insert rows in one transaction per connection. With a single connection, this is atomic."""
        writer = df.select(*self.columns).drop(*self.generated).write.format("jdbc")
        writer.options(**self.options).save(
            mode="append", dbtable=self.name, numPartitions=self.connections
        )

    def _load(self, **options: str | int) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).load(**options)
