"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. The first tier is a broadcast hash table of
token counts for the corpus's frequent pre-tokens. Misses fall back to a per-worker cache, which
encodes them as needed. Counting shuffles neither texts nor pre-tokens.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.batches import add_text_columns, slice_batches, get_texts
from barograph.llm.vocabulary import Vocabulary
from barograph.llm.workers import (
    MAX_CACHE_ENTRIES,
    MAX_CACHE_KEY_LENGTH,
    broadcast_tokenizer,
)

MAX_LOOKUP_ENTRIES = 100_000
MAX_SUMMARY_ENTRIES = 40_000

_BLOCKS_PER_SUMMARY = 6


def build_token_count_lookup(
    docs_df: DataFrame, tokenizer_path: str, entries: int = MAX_LOOKUP_ENTRIES
) -> dict[str, int]:
    """Return token counts for the top `entries` pre-tokens by frequency, up to 64 characters each.

    Every text is scanned, and each task emits one summary of bounded size. The lookup affects only
    the speed of counting, so it can be reused across corpora.
    """
    get_vocabulary = broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_path, Vocabulary
    )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in slice_batches(batches):
            for _, pre_tokens in get_vocabulary().splitter.split(
                get_texts(batch).to_pylist()
            ):
                counts = {
                    "pre_token": pre_tokens.dictionary,
                    "uses": np.bincount(pre_tokens.indices),
                }
                partial_counts.append(
                    pa.table(counts).filter(_is_cacheable(pre_tokens.dictionary))
                )
                if len(partial_counts) > _BLOCKS_PER_SUMMARY:
                    partial_counts = [_select_most_frequent(partial_counts)]
        if partial_counts:
            yield from _select_most_frequent(partial_counts).to_batches()

    summaries_df = docs_df.select("text").mapInArrow(
        summarize_partition, "pre_token string, uses long"
    )
    totals_df = summaries_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    top_pre_tokens = (
        totals_df.orderBy(F.desc("uses"), "pre_token")
        .limit(entries)
        .toArrow()["pre_token"]
    )
    vocabulary = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    token_counts = vocabulary.encode(
        top_pre_tokens.combine_chunks().cast(pa.string())
    ).value_lengths()
    return dict(zip(top_pre_tokens.to_pylist(), token_counts.to_pylist()))


def _is_cacheable(pre_tokens: pa.StringArray) -> np.ndarray:
    return pc.utf8_length(pre_tokens).to_numpy() <= MAX_CACHE_KEY_LENGTH


def _select_most_frequent(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("pre_token", use_threads=False)
    totals = grouped.aggregate([("uses", "sum")]).rename_columns({"uses_sum": "uses"})
    repeated = totals.filter(pc.greater(totals["uses"], 1))
    return repeated.sort_by([("uses", "descending")]).slice(0, MAX_SUMMARY_ENTRIES)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, lookup: dict[str, int] | None = None
) -> DataFrame:
    """Replace `text` with `n_tokens`, its token count without added tokens or truncation.

    `lookup` is the result of `build_token_count_lookup` for this tokenizer; by default it is built
    from `docs_df`. A special token within a text counts as one token, and a null or empty text has
    zero. Duplicate rows and other columns are preserved.
    """
    if lookup is None:
        lookup = build_token_count_lookup(docs_df, tokenizer_path)
    broadcast_lookup = docs_df.sparkSession.sparkContext.broadcast(lookup)
    get_counter = broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_path, TokenCounter
    )

    def count_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [get_counter().count(texts.to_pylist(), broadcast_lookup.value)]

    return add_text_columns(docs_df, count_batch, "n_tokens long", keep_text=False)


class TokenCounter:
    """A per-worker vocabulary and `cache` of token counts. The cache is cleared when full."""

    def __init__(self, tokenizer_json: str, capacity: int = MAX_CACHE_ENTRIES) -> None:
        self._vocabulary = Vocabulary(tokenizer_json)
        self._capacity = capacity
        self.cache: dict[str, int] = {}

    def count(self, texts: list[str], lookup: dict[str, int]) -> np.ndarray:
        """Return the token count of each text. Only pre-tokens missing from `lookup` are cached."""
        counts = np.zeros(len(texts), np.int64)
        for row_indices, pre_tokens in self._vocabulary.splitter.split(texts):
            np.add.at(
                counts,
                row_indices,
                self._lengths(pre_tokens.dictionary, lookup).take(pre_tokens.indices),
            )
        return counts

    def _lengths(
        self, pre_tokens: pa.StringArray, lookup: dict[str, int]
    ) -> np.ndarray:
        keys = pre_tokens.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(pre_tokens), np.int64)
        misses = np.arange(len(pre_tokens))
        for tier in (lookup, self.cache):
            lengths[misses] = np.fromiter(
                map(tier.get, keys[misses], repeat(0)), np.int64
            )
            misses = misses[lengths[misses] == 0]
        uncached = pre_tokens.take(misses)
        lengths[misses] = self._vocabulary.encode(uncached).value_lengths()

        to_cache = misses[_is_cacheable(uncached)][: self._capacity]
        if len(self.cache) + len(to_cache) > self._capacity:
            self.cache.clear()
        self.cache.update(zip(keys[to_cache], lengths[to_cache].tolist()))
        return lengths
