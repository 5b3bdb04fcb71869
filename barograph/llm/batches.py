"""Apply vectorised functions to a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of text. Longer texts are never split."""
    release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            np.cumsum(lengths, dtype=np.int64) // target_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(lengths)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, so workers reused across tasks don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_texts(batch: pa.RecordBatch) -> pa.StringArray:
    """Return the batch's `text` column with nulls replaced by empty strings."""
    return batch["text"].cast(pa.string()).fill_null("")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Run `mapInArrow` with arbitrary column names. `func` passes columns through by position."""
    safe_names = [
        name if name.isidentifier() else f"#{i}" for i, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(func, schema)


def add_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.StringArray], Sequence],
    columns_ddl: str,
    keep_text: bool = True,
) -> DataFrame:
    """Apply `compute` to each slice of texts and append its results as `columns_ddl`."""
    added_schema = StructType.fromDDL(columns_ddl)
    arrow_fields = [
        pa.field(field.name, to_arrow_type(field.dataType)) for field in added_schema
    ]
    drop_cols = [] if keep_text else ["text"]

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for field, values in zip(arrow_fields, compute(get_texts(batch))):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch.drop_columns(drop_cols)

    docs = docs.drop(*added_schema.names)
    return map_batches(
        docs, append_columns, StructType([*docs.drop(*drop_cols).schema, *added_schema])
    )


def get_text_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split flat `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window over `hashes`, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)
    return window_hashes
