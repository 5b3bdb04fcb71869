"""Write Parquet files for tables with a very large number of small partitions.

Spark's writer sets up a Hadoop output for each file and, on a mounted disk, spawns a process for
each file and directory. With one partition per location and day, that overhead dominates the write.
Instead, Spark shuffles and sorts the rows, and its tasks write each partition with Arrow.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.schemas import to_ddl
from barograph.sources.file_jobs import RecordBatches
from barograph.sources.files import open_filesystem

_ROW_GROUP_BYTES = 32 * 1024 * 1024
_FILES_PER_BATCH = 4096
# Below this row count, dictionary encoding costs time and saves almost no space.
_DICTIONARY_MIN_ROWS = 100


def write_staged_files(
    df: DataFrame, partition_by: Sequence[str], folder: str
) -> DataFrame:
    """Write one file per table partition per task, omitting the partition columns.

    Returns a manifest with each file's partition values as strings and its `name` relative to
    `folder`. Evaluating the manifest writes the files, so the caller must materialize it. Files
    from failed tasks are not listed.
    """
    string_casts = {name: F.col(name).cast("string") for name in partition_by}
    sorted_df = df.sortWithinPartitions(*partition_by).withColumns(string_casts)
    manifest_schema = dict.fromkeys([*partition_by, "name"], "string")
    return sorted_df.mapInArrow(
        partial(_write_task, folder, list(partition_by)), to_ddl(manifest_schema)
    )


def _write_task(
    folder: str, keys: list[str], batches: RecordBatches
) -> Iterator[pa.RecordBatch]:
    filesystem, path = open_filesystem(folder)
    attempt_id = uuid4().hex
    filesystem.create_dir(f"{path}/{attempt_id}")

    def write_partitions() -> Iterator[tuple]:
        for index, (values, group) in enumerate(
            groupby(_split_batches_by_key(batches, keys), itemgetter(0))
        ):
            name = f"{attempt_id}/part-{attempt_id}-{index}.snappy.parquet"
            with filesystem.open_output_stream(f"{path}/{name}", None, 1 << 16) as sink:
                _write_file(sink, map(itemgetter(1), group))
            yield *values, name

    written_files = write_partitions()
    while files := list(islice(written_files, _FILES_PER_BATCH)):
        columns = [
            pa.array(column_values, pa.string()) for column_values in zip(*files)
        ]
        yield pa.record_batch(columns, [*keys, "name"])


def _split_batches_by_key(
    batches: RecordBatches, keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch wherever a key changes, yielding (key values, slice) pairs."""
    for batch in filter(len, batches):
        run_ends = (pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
        ends = sorted(set().union(*run_ends))
        starts = [0, *ends[:-1]]
        key_tuples = zip(*[batch[key].take(starts).to_pylist() for key in keys])
        data = batch.select([name for name in batch.schema.names if name not in keys])
        for key_tuple, start, end in zip(key_tuples, starts, ends):
            yield key_tuple, data.slice(start, end - start)


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        num_bytes += batch.get_total_buffer_size()
        if num_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(sink: pa.NativeFile, batches: Iterable[pa.RecordBatch]) -> None:
    row_groups = _iter_row_groups(batches)
    first_group = next(row_groups)
    # Arrow omits NaN from min/max statistics, so Spark's filter pushdown would skip matching rows.
    stats_columns = [
        field.name
        for field in first_group.schema
        if not pa.types.is_floating(field.type)
    ]
    options = {
        "write_statistics": stats_columns,
        "use_dictionary": len(first_group) >= _DICTIONARY_MIN_ROWS,
    }
    with pq.ParquetWriter(
        sink, first_group.schema, store_schema=False, **options
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
