"""External partitioned Parquet tables that SQL users query by name."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import all_of, quoted
from barograph.functions.keys import unescape_name
from barograph.operators.joins import (
    null_safe_anti_join,
    salted_join,
    broadcast_if_small,
)
from barograph.schemas import ColumnTypes
from barograph.session import (
    Scratch,
    set_missing_conf,
    get_listing_defaults,
    qualify_path,
    through_parquet,
)
from barograph.sources.file_jobs import move_files
from barograph.sources.files import Folder, open_filesystem
from barograph.sources.layout import PartitionLayout, sql_literal
from barograph.sources.partition_files import write_staged_files

# Non-date partition columns are filtered by hashing them into this many buckets, which bounds the
# size of the predicate regardless of how many locations a batch has.
_FILTER_BUCKETS = 1 << 16

# Vectored reads hand each file to other threads and block, which only pays off for large files.
_READ_OPTIONS = "'parquet.hadoop.vectored.io.enabled' = 'false'"

_ADDED_COLUMNS_FILE = "_added_columns"
# Contains one of the two states below or, while files are being swapped, the rewrite ID.
_STATE_FILE = "_state"
_APPENDING, _SETTLED = "appending", "settled"


def physical_row_id() -> Column:
    """Hash the file path and row index. Even duplicate rows differ, so this can salt any hot key."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


class PartitionedTable:
    """A catalog table over `key=value` partition directories, written by one job at a time.

    The directories always match the table's contents, so it can be read by name or by path. A write
    lists, opens and registers only the affected partitions. Files are never deleted: those replaced
    by a rewrite are archived under `history_path`. `day_columns` are the partition columns that
    identify a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: ColumnTypes,
        partition_by: Sequence[str],
        day_columns: Sequence[str] | None = None,
    ):
        if not re.fullmatch(r"\w+(\.\w+)*", name):
            raise ValueError(f"{name!r} is not a plain table name.")
        self.spark = spark
        self.name = name
        self.path = qualify_path(spark, path)
        self.history_path = f"{self.path}_history"
        self.partition_by = list(partition_by)
        self.day_columns = list(day_columns or partition_by)
        self._folder = Folder(self.path)
        self.columns = columns | json.loads(
            self._folder.read(_ADDED_COLUMNS_FILE) or "{}"
        )
        self._layout = PartitionLayout(
            spark, self.path, {name: columns[name] for name in partition_by}
        )
        self._is_declared = False

    def declare(self) -> bool:
        """Create the catalog table if it doesn't exist, and return whether it was created."""
        is_new = not self.spark.catalog.tableExists(self.name)
        if is_new:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({_to_quoted_ddl(self.columns)}) USING parquet "
                f"OPTIONS ({_READ_OPTIONS}) "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION {sql_literal(self.path)}"
            )
        else:
            self._update_declaration()
        self._is_declared = True
        return is_new

    def add_columns(self, columns: ColumnTypes) -> None:
        """Add columns to the schema. They are null in existing rows, and later writers keep them."""
        self._finish_stopped_write()
        if not columns.keys() <= self.columns.keys():
            self.columns = self.columns | columns
            self._folder.write(_ADDED_COLUMNS_FILE, json.dumps(self.columns).encode())
            self._update_declaration()

    def recover_partitions(self) -> None:
        """Register every partition on storage. Unlike a write, this lists the whole table."""
        if self._folder.entries().keys() - {_STATE_FILE}:
            self._layout.register(self.name, self._layout.find_folders())
            self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read the table lazily. Results reflect any write made before their action runs.

        Directories are listed only when the action runs, so the settings from
        `get_listing_defaults` stay on the session. Values it already has are not overridden.
        """
        set_missing_conf(self.spark, get_listing_defaults(self.spark))
        if not self._is_declared and self.declare():
            self.recover_partitions()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*map(quoted, self.columns))

    def read_for_update(self) -> DataFrame:
        """Complete any interrupted write, then `read`. Use this in jobs that are about to write."""
        self._finish_stopped_write()
        return self.read()

    def read_near(self, df: DataFrame, range_columns: Sequence[str] = ()) -> DataFrame:
        """Return `read_for_update`, pruned by the predicate that `near` builds from `df`."""
        return self.read_for_update().filter(self.near(df, range_columns))

    def scan(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or selected columns, listing and opening the files on the executors.

        This is much faster than `read` for many small files. However, filters aren't pushed down
        and Spark underestimates the result's size, so materialize or reduce it before joining.
        """
        return self._layout.scan(
            self.read().select(*map(quoted, columns or self.columns)).schema
        )

    def scan_near(
        self, df: DataFrame, range_columns: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        """Like `read_near`, but `scan` exactly the partitions of `df`, staging their list in `scratch`."""
        schema = self.read_for_update().schema
        range_aggs = [
            F.struct(F.min(n).alias("first"), F.max(n).alias("last")).alias(n)
            for n in range_columns
        ]
        partitions_df = scratch.stage(
            self._typed(df).groupBy(*self.partition_by).agg(*range_aggs)
        )
        bound_aggs = [
            (F.min(f"{name}.first"), F.max(f"{name}.last")) for name in range_columns
        ]
        ranges = partitions_df.select(
            *[F.array(*map(F.unix_micros, pair)) for pair in bound_aggs]
        ).first()
        is_in_range = all_of(
            F.isnull(n) | F.unix_micros(n).between(*bounds)
            for n, bounds in zip(range_columns, ranges)
        )
        return self._layout.scan(schema, partitions_df).filter(is_in_range)

    def snapshot(self, scratch: Scratch, condition: Column | None = None) -> DataFrame:
        """Stage a compacted copy of `read_for_update`, with each row's source file in `_file`.

        Scan cost grows with the file count, so this suits jobs that read the same rows repeatedly.
        """
        existing_df = self.read_for_update().filter(
            F.lit(True) if condition is None else condition
        )
        return scratch.stage(_with_file_metadata(existing_df))

    def read_partitions(
        self, partitions_df: DataFrame, snapshot_df: DataFrame | None = None
    ) -> DataFrame:
        """Read exactly the listed partitions, adding each row's `physical_row_id` as `place`.

        `partitions_df` must be materialized and deduplicated. Its extra columns are joined onto the
        rows. Given a `snapshot_df` that covers the partitions, no table files are opened.
        """
        partition_key = F.struct(*self.partition_by).alias("_partition")
        existing_df = (
            self.read_near(partitions_df) if snapshot_df is None else snapshot_df
        )
        existing_df = existing_df.select(
            *map(quoted, self.columns), physical_row_id().alias("place"), partition_key
        )
        lookup_df = partitions_df.select("*", partition_key).drop(*self.partition_by)
        return salted_join(
            existing_df, lookup_df, ["_partition"], spread_by=["place"]
        ).drop("_partition")

    def near(self, df: DataFrame, range_columns: Sequence[str] = ()) -> Column:
        """Build a pruning predicate that matches the partitions of `df`, with few false positives.

        It compares against literals, so Spark applies it before listing any directory. It is exact
        for a single partition column. Partition columns missing from `df` aren't filtered. The
        timestamp columns in `range_columns` are also limited to their min/max range in `df`.
        """
        non_day_columns = [
            c
            for c in self.partition_by
            if c in df.columns and c not in self.day_columns
        ]
        bucket_exprs = [
            f"pmod(hash({', '.join(names)}), {_FILTER_BUCKETS})"
            for names in (self.day_columns, non_day_columns)
            if names
        ]
        day_aggs = {name: F.collect_set(name) for name in self.day_columns}
        range_aggs = {
            n: F.array(F.unix_micros(F.min(n)), F.unix_micros(F.max(n)))
            for n in range_columns
        }
        column_stats, used_buckets = df.select(
            F.struct(
                *[
                    F.struct(v, F.bool_or(F.isnull(n)))
                    for n, v in (day_aggs | range_aggs).items()
                ]
            ),
            F.array(
                *[F.collect_set(F.expr(bucket_expr)) for bucket_expr in bucket_exprs]
            ),
        ).first()

        def build_predicate(name: str, values: list, has_null: bool) -> Column:
            if name in range_columns:
                predicate = F.col(name).between(
                    *[F.timestamp_micros(F.lit(v)) for v in values]
                )
            else:
                predicate = F.col(name).isin(values)
            return predicate | F.isnull(name) if has_null else predicate

        conditions = [
            build_predicate(name, *stats)
            for name, stats in zip(day_aggs | range_aggs, column_stats)
        ]
        for bucket_expr, bucket_ids in zip(bucket_exprs, used_buckets):
            conditions.append(
                F.expr(f"{bucket_expr} IN ({', '.join(map(str, bucket_ids or [-1]))})")
            )
        return all_of(conditions)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition values of `df`."""
        return self._typed(df).select(*self.partition_by).distinct()

    def write_folders(self, df: DataFrame) -> None:
        """Append rows to the partition directories, bypassing the catalog like an external writer."""
        with Scratch(self.spark, "append") as scratch:
            self._write(self._clustered(df), self.path, scratch)

    def append(self, df: DataFrame) -> None:
        """Append rows and register any new partitions. `df` is evaluated once."""
        self._finish_stopped_write()
        with Scratch(self.spark, "append") as scratch, self._unsettled(_APPENDING):
            partitions_df = self._write(self._clustered(df), self.path, scratch)
            self._layout.register(self.name, partitions_df.distinct())

    def append_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Append the rows whose key isn't in the table yet. The key must determine the partition.

        This is idempotent: a retry adds nothing or completes an interrupted append. `df` is
        evaluated twice, so it should be a narrow transformation of materialized data. Returns a
        pruned scan of the table that includes all of `df`. A caller can pass that scan as
        `existing_df` if it knows one that contains few other rows.
        """
        with Scratch(self.spark, "append") as scratch:
            if existing_df is None:
                timestamp_columns = [
                    name for name in key_columns if self.columns[name] == "timestamp"
                ]
                lookup_df = existing_df = self.read_near(
                    self._typed(df), timestamp_columns
                )
            else:
                lookup_df = broadcast_if_small(
                    scratch.stage(existing_df.select(*key_columns))
                )
            self.append(null_safe_anti_join(df, lookup_df, key_columns))
        return existing_df

    def replace_partitions(
        self,
        partitions_df: DataFrame,
        df: DataFrame,
        file_number: Column | None = None,
        snapshot_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the listed partitions with `df`, which may leave some of them empty.

        `df` may be derived from this table, and must lie within the listed partitions. With
        `file_number`, a partition gets at most one file per distinct value of that expression.
        A `snapshot_df` that covers the partitions avoids a scan for their file names.

        New files are staged and moved in next to the old ones, which are only then archived to
        `history_path`. Readers may therefore see duplicates but never miss a row, even if the write
        is interrupted. The next writer completes an interrupted write.
        """
        rewrite_id = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
        rewrite_path = f"{self.history_path}/{rewrite_id}"
        with Scratch(self.spark, "rewrite") as scratch:
            partitions_df = scratch.stage(self.partitions_of(partitions_df))
            if partitions_df.isEmpty():
                return
            folders_df = self._layout.with_folder(partitions_df)
            existing_df = (
                _with_file_metadata(self.read_near(partitions_df))
                if snapshot_df is None
                else snapshot_df
            )
            files_df = existing_df.select(*self.partition_by, "_file.file_name")
            files_df = self._layout.with_folder(files_df.distinct()).join(
                folders_df, "folder", "semi"
            )
            name = F.concat_ws("/", "folder", unescape_name("file_name")).alias("name")
            outdated_df = through_parquet(
                files_df.select("folder", name), f"{rewrite_path}/outdated"
            )
            self._write(
                self._clustered(df, file_number), f"{rewrite_path}/incoming", scratch
            )
            with self._unsettled(rewrite_id):
                self._move_in(rewrite_id)
                self._layout.register(
                    self.name, folders_df.join(outdated_df, "folder", "anti")
                )
                self._move_out(rewrite_id)

    def _move_in(self, rewrite_id: str) -> None:
        incoming_path = f"{self.history_path}/{rewrite_id}/incoming"
        move_files(self._layout.find_files(incoming_path), incoming_path, self.path)

    def _move_out(self, rewrite_id: str) -> None:
        rewrite_path = f"{self.history_path}/{rewrite_id}"
        outdated_df = self.spark.read.schema("name string").parquet(
            f"{rewrite_path}/outdated"
        )
        move_files(outdated_df, self.path, f"{rewrite_path}/replaced")

    def _finish_stopped_write(self) -> None:
        """Recover partitions if the catalog entry is new, and complete any interrupted write."""
        is_new = not self._is_declared and self.declare()
        state = (self._folder.read(_STATE_FILE) or _SETTLED.encode()).decode()
        if state == _SETTLED:
            if is_new:
                self.recover_partitions()
            return
        with self._unsettled(state):
            if state != _APPENDING:
                self._move_in(state)
            self.recover_partitions()
            if state != _APPENDING:
                self._move_out(state)

    @contextmanager
    def _unsettled(self, state: str) -> Iterator[None]:
        self._folder.write(_STATE_FILE, state.encode())
        try:
            yield
        finally:
            self.spark.catalog.refreshTable(self.name)
        self._folder.write(_STATE_FILE, _SETTLED.encode())

    def _update_declaration(self) -> None:
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        location = details.get("Location", "")
        is_same_location = open_filesystem(location)[1] == open_filesystem(self.path)[1]
        if details.get("Type") != "EXTERNAL" or not is_same_location:
            raise ValueError(
                f"{self.name} exists, but not as an external table at {self.path}."
            )
        if missing_columns := {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in details
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_to_quoted_ddl(missing_columns)})"
            )

    def _write(self, df: DataFrame, target_path: str, scratch: Scratch) -> DataFrame:
        """Write files in the table's layout under `target_path`, and return each file's partition.

        The files are staged first, and the executors move them into place once all are complete.
        """
        with Scratch(self.spark, "_drafts", target_path) as staging:
            staging_path = staging.new_path()
            files_df = scratch.stage(
                write_staged_files(df, self.partition_by, staging_path)
            )
            self._layout.record_long_names(files_df)
            manifest_df = self._layout.with_folder(files_df)
            new_name = F.concat_ws("/", "folder", F.substring_index("name", "/", -1))
            move_files(manifest_df, staging_path, target_path, new_name)
        return manifest_df.drop("name")

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema. Missing columns and empty partition values become null."""

        def build_cast_expr(name: str, data_type: str) -> str:
            expr = f"CAST({quoted(name) if name in input_columns else 'NULL'} AS {data_type})"
            is_string_partition = name in self.partition_by and data_type == "string"
            return (
                f"nullif({expr}, '')" if is_string_partition else expr
            ) + f" AS {quoted(name)}"

        input_columns = set(df.columns)
        return df.selectExpr(
            *[build_cast_expr(*column) for column in self.columns.items()]
        )

    def _clustered(self, df: DataFrame, file_number: Column | None = None) -> DataFrame:
        """Repartition for one file per partition, letting Spark split any too large for one task.

        In a deep layout, leaf partitions go to the task that creates their parent directory, so
        that not every task has to create every parent.
        """
        keys = (
            self.partition_by[:-1] if len(self.partition_by) > 2 else self.partition_by
        )
        if file_number is None:
            return self._typed(df).hint("rebalance", *keys)
        return self._typed(df.repartition(*self.partition_by, file_number))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_file", F.struct("_metadata.file_name", "_metadata.file_size")
    )


def _to_quoted_ddl(columns: ColumnTypes) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
