"""Word n-grams, both literal and as templates with typed slots for numbers, names and units."""

import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barograph.llm.batches import (
    hash_windows,
    build_list_array,
    sizes_to_offsets,
    slice_batches,
    get_texts,
)
from barograph.llm.workers import BoundedCache

PLAIN, NUMBER, NAME, UNIT = range(4)
# An n-gram made up mostly of placeholders would match any table or list of names.
MIN_LITERAL_WORDS = 3

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[$€£¥%°]")
_NGRAM_SCHEMA = "n_words long, place long, width int, window long, slots array<long>"

_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half""".split()
)
# Units of money, time, length, mass, volume, speed and proportion. Plurals ending in "s" also match.
_UNITS = frozenset(
    """$ € £ ¥ dollar cent euro pound yen second sec minute min hour hr h day week month year
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz lb
    ml l liter litre cup pint quart gallon mph kph % percent ° degree""".split()
)
# Words that often start a sentence or question. They are not names, even when capitalized.
_SENTENCE_STARTERS = frozenset(
    """a after all an and as at but by calculate each every find for from given he her his how i if
    in is it its of on she so suppose that the their then there these they this to we what when
    where which while who why with you""".split()
)


def get_slot_type(word: str) -> int:
    """Return a word's slot type. Context is ignored, so the type is consistent across texts."""
    folded = word.casefold()
    if word[0].isdigit() or folded in _NUMBER_WORDS:
        return NUMBER
    if folded in _UNITS or folded.removesuffix("s") in _UNITS:
        return UNIT
    return (
        NAME
        if word[0].isupper() and not word.isupper() and folded not in _SENTENCE_STARTERS
        else PLAIN
    )


def _hash_word(word: str) -> bytes:
    """Hash the case-folded word and store its slot type in the two lowest bits."""
    word_hash = xxhash.xxh3_64_intdigest(word.casefold().encode())
    return struct.pack("Q", word_hash & ~3 | get_slot_type(word))


def extract_word_ngrams(
    texts_df: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Expand rows of `key` and `text` into one row per word n-gram, for each of the `widths`.

    `window` is the n-gram's hash and `place` is its word offset. Case, punctuation and whitespace
    are ignored. Each n-gram is emitted in literal form with empty `slots`. If it contains numbers,
    names or units and enough literal words, it is also emitted as a template, with the hashes of
    the replaced words in order in `slots`. `hash_filter` filters the n-gram hashes before rows are
    built.
    """

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_hash = BoundedCache(_hash_word).__getitem__
        for batch in slice_batches(batches):
            normalized = [
                unicodedata.normalize("NFKC", text)
                for text in get_texts(batch).to_pylist()
            ]
            packed = [
                b"".join(map(cached_hash, _WORD_PATTERN.findall(text)))
                for text in normalized
            ]
            word_hashes = np.frombuffer(b"".join(packed), np.uint64)
            offsets = sizes_to_offsets(
                [len(row) // word_hashes.itemsize for row in packed]
            )
            for width in widths:
                for starts, hashes, slots in _iter_ngrams(
                    word_hashes, width, hash_filter
                ):
                    row_indices = np.searchsorted(offsets, starts, side="right") - 1
                    columns = {
                        "key": batch["key"].take(row_indices),
                        "n_words": np.diff(offsets)[row_indices],
                        "place": starts - offsets[row_indices],
                        "width": np.full(len(row_indices), width, np.int32),
                        "window": hashes.view(np.int64),
                        "slots": slots,
                    }
                    yield pa.record_batch(columns).filter(
                        starts + width <= offsets[row_indices + 1]
                    )

    schema = StructType([texts_df.schema["key"], *StructType.fromDDL(_NGRAM_SCHEMA)])
    return texts_df.select("key", "text").mapInArrow(extract_ngrams, schema)


def _iter_ngrams(
    word_hashes: np.ndarray,
    width: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Yield the start offsets, hashes and slots of the literal n-grams, then of the templates."""
    slot_types = word_hashes & 3
    slot_offsets = sizes_to_offsets(slot_types != PLAIN)
    n_slots = slot_offsets[width:] - slot_offsets[:-width]
    is_template = (n_slots > 0) & (width - n_slots >= MIN_LITERAL_WORDS)
    literal_hashes = word_hashes - slot_types
    for words, starts, has_slots in (
        (literal_hashes, np.arange(len(n_slots)), False),
        (
            np.where(slot_types != PLAIN, slot_types, literal_hashes),
            np.flatnonzero(is_template),
            True,
        ),
    ):
        hashes = hash_windows(words, width)
        if hash_filter:
            starts = starts[hash_filter(hashes[starts])]
        ngrams = word_hashes[starts[:, None] + np.arange(width)]
        is_slot = (ngrams & 3 != PLAIN) & has_slots
        yield starts, hashes[starts], build_list_array(
            ngrams[is_slot].view(np.int64), is_slot.sum(axis=1)
        )
