"""Read Parquet files from tables with a very large number of small partitions.

Spark's scan collects all file names on the driver and sets up a Hadoop input for each, which takes
far longer than reading a day's rows. Instead, Spark distributes the file names, and its tasks read
the files with Arrow.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barograph.sources.file_jobs import RecordBatches, repartition_for_io
from barograph.sources.files import open_filesystem
from barograph.sources.long_names import LongNameRegistry

_ROWS_PER_BATCH = 8192

# A file's index in the file list, paired with a batch of its rows.
_IndexedBatch = tuple[int, pa.RecordBatch]


def read_files(
    files_df: DataFrame, folder: str, schema: StructType, aliased: Sequence[str]
) -> DataFrame:
    """Read the files listed in the `_name` column, relative to `folder`.

    Columns present in `files_df` take their values from it, and those in `aliased` have their
    aliases resolved to the original long names. Columns missing from a file are null.
    """
    task = partial(_read_task, folder, to_arrow_schema(schema), list(aliased))
    return repartition_for_io(files_df, "_name").mapInArrow(task, schema)


def _read_task(
    folder: str, schema: pa.Schema, aliased: list[str], batches: RecordBatches
) -> Iterator[pa.RecordBatch]:
    filesystem, path = open_filesystem(folder)
    resolve = LongNameRegistry(folder).resolve
    for files in batches:
        file_columns = {
            name: files[name] for name in schema.names if name in files.schema.names
        }
        for name in file_columns.keys() & aliased:
            file_columns[name] = pa.array(
                [v and resolve(v) for v in file_columns[name].to_pylist()], pa.string()
            )
        data_schema = pa.schema(
            field for field in schema if field.name not in file_columns
        )
        indexed_batches = (
            (file_index, batch)
            for file_index, name in enumerate(files["_name"].to_pylist())
            for batch in _read_file(filesystem, f"{path}/{name}", data_schema)
        )
        for group in _group_batches(indexed_batches):
            file_indices, data_batches = zip(*group)
            row_file_indices = np.repeat(
                file_indices, [len(batch) for batch in data_batches]
            )
            table = pa.Table.from_batches(data_batches, data_schema)
            columns = [
                (
                    file_columns[name].take(row_file_indices)
                    if name in file_columns
                    else table[name].combine_chunks()
                )
                for name in schema.names
            ]
            yield pa.record_batch(columns, schema=schema)


def _group_batches(
    indexed_batches: Iterable[_IndexedBatch],
) -> Iterator[list[_IndexedBatch]]:
    buffer, num_rows = [], 0
    for indexed_batch in indexed_batches:
        buffer.append(indexed_batch)
        num_rows += len(indexed_batch[1])
        if num_rows >= _ROWS_PER_BATCH:
            yield buffer
            buffer, num_rows = [], 0
    if buffer:
        yield buffer


def _read_file(
    filesystem: fs.FileSystem, path: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    with filesystem.open_input_file(path) as source:
        if not source.size():
            return
        parquet_file = pq.ParquetFile(
            source, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        for batch in parquet_file.iter_batches(
            _ROWS_PER_BATCH, columns=schema.names, use_threads=False
        ):
            yield batch if batch.schema == schema else _conform_to_schema(batch, schema)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(batch))
    columns = [
        batch[name] if name in batch.schema.names else nulls for name in schema.names
    ]
    return pa.record_batch(
        [c.cast(data_type) for c, data_type in zip(columns, schema.types)],
        schema=schema,
    )
