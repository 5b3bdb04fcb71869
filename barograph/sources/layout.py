"""Hive-style partition naming, discovery and catalog registration."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barograph.functions.columns import all_of, evaluate_once
from barograph.functions.keys import unescape_name
from barograph.schemas import ColumnTypes
from barograph.sources.file_jobs import (
    MAX_CONCURRENT_CALLS,
    repartition_for_io,
    list_tree,
    list_trees,
)
from barograph.sources.files import Folder
from barograph.sources.long_names import (
    ALIAS_PATTERN,
    MAX_NAME_BYTES,
    LongNameRegistry,
    alias_column,
)
from barograph.sources.partition_scan import read_files

# The null placeholder and the percent-escaped characters in Hive-style directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Matches the rest of the path after the partition directory, for files that Spark would read.
_DATA_FILE_PATTERN = r"/[^._/][^/]*(?<!\._COPYING_)"

_PARTITIONS_PER_STATEMENT = 500


def sql_literal(value: object) -> str:
    """Format a value as a SQL literal, escaped against quoting errors and variable substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + re.sub(r"[\\'${}]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
        + "'"
    )


def _encode_partition_dir(column: str) -> Column:
    """Build a column's `key=value` directory name, escaped the same way as by Spark's writer."""

    def escape_char(char: Column) -> Column:
        percent_encoded = F.format_string("%%%02X", F.ascii(char))
        return F.when(char.rlike(_PARTITION_ESCAPE_PATTERN), percent_encoded).otherwise(
            char
        )

    text = F.col(column).cast("string")
    escaped = F.array_join(F.transform(F.split(text, ""), escape_char), "")
    value = F.when(text.rlike(_PARTITION_ESCAPE_PATTERN), escaped).when(
        text != "", text
    )
    return F.concat(F.lit(f"{column}="), value.otherwise(_HIVE_DEFAULT_PARTITION))


def _decode_partition_value(spelled: Column) -> Column:
    """Decode the value part of a `key=value` directory name; the default partition becomes null."""
    is_escaped = spelled.contains("%")
    return F.when(is_escaped, unescape_name(spelled)).when(
        spelled != _HIVE_DEFAULT_PARTITION, spelled
    )


class PartitionLayout:
    """Nested `key=value` directories under `path`, one level for each of the partition `columns`.

    A value too long for a directory name is stored under an alias. The catalog keeps the original.
    """

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._long_names = LongNameRegistry(path)
        string_columns = [
            name for name, data_type in columns.items() if data_type == "string"
        ]
        self._limited = [] if Folder(path).is_object_store else string_columns

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Replace partition values with their aliases where the directory names use one."""
        aliases = {
            name: F.when(self._needs_alias(name), alias_column(F.col(name))).otherwise(
                F.col(name)
            )
            for name in self._limited
        }
        return df.withColumns(aliases)

    def with_folder(self, df: DataFrame) -> DataFrame:
        """Apply `as_stored` and add `folder`, the partition path relative to the table root."""
        folder = F.concat_ws("/", *map(_encode_partition_dir, self._columns))
        return self.as_stored(df).withColumn("folder", folder)

    def record_long_names(self, partitions: DataFrame) -> None:
        """Register the aliases of these partitions. Call this before writing their directories."""
        for name in self._limited:
            long_values = partitions.filter(self._needs_alias(name)).select(name)
            for (value,) in long_values.toLocalIterator():
                self._long_names.record(value)

    def find_folders(self) -> DataFrame:
        """Discover all stored partitions, in `with_folder` format. Listing runs on executors."""
        entries = self._walk(self._path, [1, len(self._columns) - 1])
        return self._with_values(entries.filter(~F.col("is_file")), "", "folder")

    def scan(
        self, schema: StructType, partitions: DataFrame | None = None
    ) -> DataFrame:
        """List and read the given distinct partitions (all by default) on the executors."""
        if partitions is None:
            entries = self._walk(self._path, [1, len(self._columns)])
        else:
            folders = self.with_folder(partitions).select(F.col("folder").alias("name"))
            entries = list_trees(
                repartition_for_io(folders, "name"), partial(Folder, self._path), [1]
            )
        files = self._with_values(
            entries.filter("is_file"), _DATA_FILE_PATTERN, "_name"
        )
        return read_files(files, self._path, schema, self._limited)

    def find_files(self, path: str) -> DataFrame:
        """List the `name` of each data file under another `path` that uses this layout."""
        entries = self._walk(path, [1, len(self._columns)])
        return entries.filter(
            F.col("is_file") & ~F.col("name").rlike("(^|/)[._]")
        ).select("name")

    def register(self, table_name: str, partitions: DataFrame) -> None:
        """Add any missing partitions to the catalog. `partitions` must be in `with_folder` format.

        The catalog only accepts SQL statements, so partitions stream through the driver in batches.
        """
        partition_iter = partitions.toLocalIterator(prefetchPartitions=True)
        lock = Lock()

        def next_batch() -> list[Row]:
            with lock:
                return list(islice(partition_iter, _PARTITIONS_PER_STATEMENT))

        def register_batches() -> None:
            try:
                for batch in iter(next_batch, []):
                    clauses = " ".join(map(self._partition_clause, batch))
                    self._spark.sql(
                        f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}"
                    )
            finally:
                # On failure, closing the iterator also stops the other threads.
                with lock:
                    partition_iter.close()

        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            for future in [
                pool.submit(register_batches) for _ in range(MAX_CONCURRENT_CALLS)
            ]:
                future.result()

    def _with_values(
        self, entries: DataFrame, suffix_pattern: str, path_col: str
    ) -> DataFrame:
        """Keep entries whose `name` is a partition path plus `suffix_pattern`; parse the values."""
        pattern = (
            "(?s)^"
            + "/".join(f"{name}=[^/]+" for name in self._columns)
            + suffix_pattern
            + r"\z"
        )
        segments = F.slice(F.split("name", "/"), 1, len(self._columns))
        encoded = F.transform(
            segments, lambda segment: F.substr(segment, F.instr(segment, "=") + 1)
        )
        decoded = F.transform(encoded, _decode_partition_value)
        matched = entries.filter(F.col("name").rlike(pattern))
        matched = matched.withColumn("texts", evaluate_once(decoded))
        raw_values = [F.get("texts", level) for level in range(len(self._columns))]
        values = [
            raw.try_cast(data_type)
            for raw, data_type in zip(raw_values, self._columns.values())
        ]
        has_valid_types = all_of(
            raw.isNull() | value.isNotNull() for raw, value in zip(raw_values, values)
        )
        return (
            matched.filter(has_valid_types)
            .select(*values, "name")
            .toDF(*self._columns, path_col)
        )

    def _partition_clause(self, partition: Row) -> str:
        values = {name: partition[name] for name in self._columns}
        values |= {
            n: self._long_names.resolve(values[n]) for n in self._limited if values[n]
        }
        spec = ", ".join(
            f"{name} = {sql_literal(value)}" for name, value in values.items()
        )
        location = sql_literal(f"{self._path}/{partition.folder}")
        return f"PARTITION ({spec}) LOCATION {location}"

    def _needs_alias(self, name: str) -> Column:
        escaped_size = F.octet_length(name) + 2 * F.regexp_count(
            name, F.lit(_PARTITION_ESCAPE_PATTERN)
        )
        is_too_long = len(f"{name}=") + escaped_size > MAX_NAME_BYTES
        # The length check short-circuits both regexes for nearly every value.
        return (F.octet_length(name) > 64) & (
            is_too_long | F.col(name).rlike(ALIAS_PATTERN)
        )

    def _walk(self, path: str, strides: Sequence[int]) -> DataFrame:
        return list_tree(self._spark, partial(Folder, path), "", filter(None, strides))
