"""An inverted index from trigrams to documents, with Boolean query evaluation.

The index is split into segments of about one megabyte of text. Each posting list is limited to its
segment, so no trigram becomes a hot key, and queries are evaluated per segment.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.batches import (
    SLICE_BYTES,
    build_list_array,
    slice_batches,
    get_text_buffers,
    get_texts,
)
from barograph.llm.corpus import row_key
from barograph.llm.trigram_queries import TrigramQuery


def posting_key() -> Column:
    """Return the document key used in posting lists. Collisions only add false-positive candidates."""
    return F.xxhash64(row_key())


def build_index(
    docs_df: DataFrame, query_trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build one row per `segment` and `trigram`, listing the `documents` that contain it.

    The full index can be stored and reused for any future rules. For a one-off scan, pass
    `query_trigrams` to index only the trigrams that its queries need.
    """
    codes = (
        None
        if query_trigrams is None
        else [int.from_bytes(trigram) for trigram in query_trigrams]
    )

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[slice(None) if codes is None else codes] = True
        for segment in slice_batches(batches):
            keys = segment["key"].to_numpy()
            postings = _extract_postings(get_texts(segment), trigram_mask)
            trigrams, sizes = np.unique(postings >> 32, return_counts=True)
            segment_id = pa.scalar(blake2b(keys.tobytes(), digest_size=16).digest())
            yield pa.record_batch(
                {
                    "segment": pa.repeat(segment_id, len(trigrams)),
                    "trigram": trigrams.astype(np.int32),
                    "documents": build_list_array(keys[postings & 0xFFFFFFFF], sizes),
                }
            )

    keyed_df = docs_df.select(posting_key().alias("key"), "text")
    return keyed_df.mapInArrow(
        index_batches, "segment binary, trigram int, documents array<long>"
    )


def _extract_postings(texts: pa.StringArray, trigram_mask: np.ndarray) -> np.ndarray:
    """Return sorted, distinct postings for the selected trigrams, packed as `trigram << 32 | row`."""
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    postings = [np.empty(0, np.int64)]
    for start in range(0, len(data), 2 * SLICE_BYTES):
        block = data[start : start + 2 * SLICE_BYTES + 2].astype(np.int32)
        trigrams = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
        positions = np.flatnonzero(trigram_mask[trigrams])
        row_indices = np.searchsorted(offsets, start + positions, side="right") - 1
        in_bounds = start + positions + 3 <= offsets[row_indices + 1]
        postings.append(
            pc.unique(
                (trigrams[positions].astype(np.int64) << 32 | row_indices)[in_bounds]
            )
        )
    return np.sort(pc.unique(np.concatenate(postings)))


def find_candidates(index_df: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return the posting `key` of each matching document and the `names` of the queries it matches."""
    trigrams = {
        int.from_bytes(t) for query in queries.values() for t in query.trigrams()
    }
    filtered_df = index_df.filter(F.col("trigram").isin(sorted(trigrams)))
    entries = F.collect_set(F.struct("trigram", "documents"))
    segments_df = filtered_df.groupBy("segment").agg(
        F.map_from_entries(entries).alias("postings")
    )
    query_results = [
        F.struct(F.lit(name), _evaluate_query(query)) for name, query in queries.items()
    ]
    matches_df = segments_df.select(F.inline(F.array(*query_results))).toDF(
        "name", "keys"
    )
    candidates_df = matches_df.select(F.explode("keys").alias("key"), "name")
    return candidates_df.groupBy("key").agg(F.collect_set("name").alias("names"))


def _evaluate_query(term: bytes | TrigramQuery) -> Column:
    """Evaluate a query on one segment by taking intersections and unions of its posting lists."""
    if isinstance(term, bytes):
        posting_list = F.try_element_at("postings", F.lit(int.from_bytes(term)))
        return F.coalesce(posting_list, F.array().cast("array<long>"))
    posting_lists = map(_evaluate_query, sorted(term.terms, key=repr))
    return reduce(F.array_intersect if term.needs_all else F.array_union, posting_lists)
