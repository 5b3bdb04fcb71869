"""Distributed file operations that run on the executors, keeping file names in DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from time import monotonic

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName
from barograph.session import SMALL_ARROW_BATCH_CONF, borrowing
from barograph.sources.files import Folder
from barograph.sources.long_names import KeyedFolder

MAX_CONCURRENT_CALLS = 8
# For calls this fast, threading costs more than it saves. The first few calls may be slower.
_FAST_CALL_THRESHOLD_SECONDS = 0.001
_LATENCY_PROBE_SECONDS = 0.05

_ENTRIES_PER_BATCH = 4096
_ENTRY_SCHEMA = "name string, stored_at timestamp, is_file boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("name", pa.string()),
        ("stored_at", pa.timestamp("us", "UTC")),
        ("is_file", pa.bool_()),
    ]
)

RecordBatches = Iterable[pa.RecordBatch]
FolderFactory = Callable[[], Folder | KeyedFolder]


def repartition_for_io(df: DataFrame, name_col: str) -> DataFrame:
    """Repartition by a hash of `name_col` to parallelize file I/O.

    The cost is per file rather than per byte, so Spark's size-based planning gives too few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    # Without the hash, Spark would skip this shuffle after a groupBy on the column and coalesce.
    return df.repartition(num_partitions, F.xxhash64(name_col))


def concurrent_map(func: Callable, *iterables: Iterable) -> list:
    """Like `map`, but switch to a thread pool once the calls are slow enough to be I/O-bound."""
    pending = zip(*iterables)
    results = []
    start_time = monotonic()
    for args in pending:
        results.append(func(*args))
        if (
            monotonic() - start_time
            > _LATENCY_PROBE_SECONDS + len(results) * _FAST_CALL_THRESHOLD_SECONDS
        ):
            break
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return results + list(pool.map(lambda args: func(*args), pending))


def run_tasks(df: DataFrame) -> None:
    """Evaluate `df` for its side effects, discarding the output."""
    with borrowing(df.sparkSession, SMALL_ARROW_BATCH_CONF):
        df.write.format("noop").mode("append").save()


def list_tree(
    spark: SparkSession,
    open_folder: FolderFactory,
    root: str,
    strides: Iterable[int | None],
) -> DataFrame:
    """List `name`, `stored_at` and `is_file` for the files and deepest directories under `root`.

    Each stride is a number of levels to descend, or None for all remaining levels. Entries are
    repartitioned between strides. A task holds at most one directory listing per level.
    """
    root_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("name"))
    return list_trees(root_df, open_folder, strides)


def list_trees(
    folders: DataFrame, open_folder: FolderFactory, strides: Iterable[int | None]
) -> DataFrame:
    """Like `list_tree`, for each `name` in `folders`. The first stride runs without a shuffle."""
    entries = folders.select(
        "name",
        F.lit(None).cast("timestamp").alias("stored_at"),
        F.lit(False).alias("is_file"),
    )
    for index, levels in enumerate(strides):
        partitioned = repartition_for_io(entries, "name") if index else entries
        entries = partitioned.mapInArrow(
            partial(_list_entries_task, open_folder, levels), _ENTRY_SCHEMA
        )
    return entries


def _list_entries_task(
    open_folder: FolderFactory, levels: int | None, batches: RecordBatches
) -> Iterator[pa.RecordBatch]:
    folder = open_folder()

    def walk(entry: dict, levels: int | None) -> Iterator[dict]:
        if entry["is_file"] or levels == 0:
            yield entry
            return
        for name, info in folder.entries(
            entry["name"], recursive=levels is None
        ).items():
            child = {"name": name, "stored_at": info.mtime, "is_file": info.is_file}
            yield from walk(child, levels - 1 if levels else 0)

    entries = (entry for batch in batches for entry in batch.to_pylist())
    descendants = (child for entry in entries for child in walk(entry, levels))
    while chunk := list(islice(descendants, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)


def move_files(
    files: DataFrame, source: str, target: str, new_name: ColumnOrName = "name"
) -> None:
    """Move each file `name` under `source` to `new_name` under `target`. This is idempotent."""

    def move_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        move_to_target = partial(Folder(source).move, target=Folder(target))
        for batch in batches:
            concurrent_map(
                move_to_target, batch["name"].to_pylist(), batch["new_name"].to_pylist()
            )
            yield batch.select(["name"])

    moves = files.select("name", new_name).toDF("name", "new_name")
    run_tasks(repartition_for_io(moves, "name").mapInArrow(move_batches, "name string"))
