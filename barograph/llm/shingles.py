"""Compute word n-gram (shingle) sets and count the shingles unique to each document."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.batches import (
    SLICE_BYTES,
    add_text_columns,
    hash_strings,
    hash_windows,
    sizes_to_offsets,
    release_memory,
    slice_batches,
    get_texts,
)

# Shingle hash width, which leaves the high bits free for a frequency class.
SHINGLE_BITS = 55
SHINGLES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 128


def compute_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of `width`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than `width` words yields one shingle,
    and a text with no words yields none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    word_counts = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad each text so that short texts still produce one full-width shingle.
    padded = np.zeros(len(row_indices) + width * len(texts), np.uint64)
    padded[np.arange(len(row_indices)) + width * row_indices] = hash_strings(
        words.dictionary
    )[words.indices]
    hashes = (hash_windows(padded, width) >> 64 - SHINGLE_BITS).view(np.int64)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_sorted(hashes[start : start + n])
        for start, n in zip(sizes_to_offsets(word_counts + width), sizes)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return np.delete(values, is_duplicate.nonzero()) if is_duplicate.any() else values


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with its `shingles`."""
    return add_text_columns(
        docs,
        lambda texts: [compute_shingle_sets(texts, width)],
        "shingles array<long>",
        keep_text=False,
    )


def with_set_digest(docs: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with the size and 128-bit digest of its shingle set."""

    def compute_sizes_and_digests(texts: pa.StringArray) -> list[list]:
        shingle_sets = compute_shingle_sets(texts, width)
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
        ]

    return add_text_columns(
        docs,
        compute_sizes_and_digests,
        "n_shingles long, set_digest binary",
        keep_text=False,
    )


def count_unique_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return partial counts (`n_private`) per `doc_id` of the shingles that occur in no other row.

    This is the only step that shuffles every shingle, so they are packed as 32-bit fingerprints
    into buckets of bounded size. Fingerprint collisions can only cause an undercount. Shingles
    repeated within a batch slice are emitted once, without document IDs, to avoid hot keys. Null IDs
    are counted under 0.
    """
    num_buckets = max(total_shingles // SHINGLES_PER_BUCKET, _MIN_BUCKETS)

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            shingle_sets = compute_shingle_sets(get_texts(batch), width)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            shingles = np.concatenate(shingle_sets)
            encoded = pa.array(shingles).dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_unique = np.bincount(codes) == 1
            yield _pack_shingles(
                shingles[is_unique[codes]], doc_ids[is_unique[codes]], num_buckets
            )
            yield _pack_shingles(
                encoded.dictionary.to_numpy()[~is_unique], None, num_buckets
            )

    texts_df = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), "text"
    )
    bucketed_df = texts_df.mapInArrow(
        bucket_shingles, "bucket long, fingerprints binary, owners binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _count_unique_in_bucket, "doc_id long, n_private long"
    )


def _pack_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray | None, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((shingles >> SHINGLE_BITS - 31) * num_buckets >> 31).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    distinct_bucket_ids, sizes = np.unique(bucket_ids, return_counts=True)

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

    return pa.record_batch(
        {
            "bucket": distinct_bucket_ids.astype(np.int64),
            "fingerprints": pack_by_bucket(shingles.astype(np.uint32)),
            "owners": (
                pa.nulls(len(sizes), pa.binary())
                if doc_ids is None
                else pack_by_bucket(doc_ids)
            ),
        }
    )


def _count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
    counts = _count_unique_by_document(bucket)
    release_memory()
    return counts


def _count_unique_by_document(bucket: pa.Table) -> pa.Table:
    nulls_last = bucket.take(pc.sort_indices(bucket["owners"].is_null()))
    fingerprints = np.frombuffer(
        b"".join(nulls_last["fingerprints"].to_pylist()), np.uint32
    )
    doc_ids = np.frombuffer(
        b"".join(nulls_last["owners"].drop_null().to_pylist()), np.int64
    )

    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    is_boundary = np.diff(sorted_keys >> 31, prepend=-1, append=-1) != 0
    positions = sorted_keys[is_boundary[:-1] & is_boundary[1:]] & (1 << 31) - 1
    distinct_doc_ids, counts = np.unique(
        doc_ids[positions[positions < len(doc_ids)]], return_counts=True
    )
    return pa.table({"doc_id": distinct_doc_ids, "n_private": counts})
