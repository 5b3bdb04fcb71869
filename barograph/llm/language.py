"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is coded in the longest
context in which it was observed; each longer context costs an escape, using method C with exclusion
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). Statistics are frozen after
training, so a byte's cost depends only on the bytes immediately before it, and a text's exact code
length is the sum of those costs. The language with the shortest code length is predicted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.batches import (
    SLICE_BYTES,
    add_text_columns,
    slice_batches,
    get_text_buffers,
    get_texts,
)

UNDETERMINED = "und"
CONTEXT_ORDER = 3
DOCUMENTS_PER_LANGUAGE = 20_000
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.9

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored as levels for context lengths 0 to `order`."""

    order: int
    trees: dict[str, list[dict[str, np.ndarray]]]


def train_language_model(
    labeled_docs: DataFrame,
    order: int = CONTEXT_ORDER,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_grams: int = MAX_NGRAMS,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows where either is null or the text is empty.

    A language with more than `documents_per_language` rows is downsampled by hash to about that
    many whole documents. The model keeps at most `max_grams` n-grams (a context plus the next
    byte), choosing those most frequent per document within their language. This bounds how much
    data is collected to the driver and broadcast.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6.")
    labeled_docs = labeled_docs.filter(F.col("lang").isNotNull())
    lang_counts = labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return LanguageModel(order, {})

    doc_count = F.create_map(*[F.lit(value) for row in lang_counts for value in row])[
        F.col("lang")
    ]
    sample = labeled_docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count) < documents_per_language
    )
    partial_counts = sample.select("lang", "text").mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram long, uses long",
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("uses").alias("uses")
    )
    count_per_doc = F.col("uses") / F.least(doc_count, F.lit(documents_per_language))
    top_ngrams = (
        ngram_counts.orderBy(count_per_doc.desc(), "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )

    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["uses"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add `lang_pred`, its `score` and its code length in `bits_per_byte`, based only on `text`.

    The score is the language's posterior probability under a uniform prior; ties go to the first
    language by name. If the text is null or has no letters, or the model is empty, the result is
    `und` with score 0 and a null code length. Duplicate rows and other columns are preserved.
    """
    order = model.order
    labels = np.array([*model.trees, UNDETERMINED], object)
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        list(model.trees.values())
    )

    def predict(texts: pa.StringArray) -> list:
        if not broadcast_trees.value:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        bits = _compute_code_lengths(texts, broadcast_trees.value, order)
        min_bits = bits.min(axis=0)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return [
            labels[np.where(has_letter, bits.argmin(axis=0), -1)],
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts), 1), mask=~has_letter
            ),
        ]

    columns_ddl = "lang_pred string, score double, bits_per_byte double"
    return add_text_columns(docs, predict, columns_ddl, keep_text)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that score at least `min_score` for a known language.

    An empty model has no basis for rejecting rows, so all are kept.
    """
    if not model.trees:
        return docs
    temp_columns = [
        name if name == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    scored = identify_languages(docs.toDF(*temp_columns), model)
    identified = scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return identified.select(temp_columns).toDF(*docs.columns)


def _extract_ngrams(
    texts: pa.StringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of byte n-grams, along with each text's offset into the chunk.

    Each n-gram packs a byte and the `order` bytes before it into a single integer.
    """
    data, offsets = get_text_buffers(texts)
    padded = np.concatenate([np.full(order, _PADDING_BYTE, np.uint8), data])
    for start in range(0, len(data), 2 * SLICE_BYTES):
        end = min(start + 2 * SLICE_BYTES, len(data))
        ngrams = np.zeros(end - start, np.int64)
        for step in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + step : end + step]
        for depth in range(order):
            positions = offsets[:-1] + depth - start
            padding_mask = (1 << 8 * (order + 1)) - (1 << 8 * (depth + 1))
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] |= padding_mask
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * SLICE_BYTES):
        for lang in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                get_texts(batch.filter(pc.equal(batch["lang"], lang))), order
            ):
                distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
                langs = pa.repeat(lang, len(counts))
                yield pa.record_batch(
                    {"lang": langs, "gram": distinct_ngrams, "uses": counts}
                )


def _build_context_tree(
    ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
) -> list[dict[str, np.ndarray]]:
    """Aggregate the highest-order n-gram counts into every shorter context.

    Each statistics array ends with a zero sentinel, so a failed lookup (index -1) returns 0.
    """
    levels = []
    for depth in range(order + 1):
        symbols, symbol_indices = np.unique(
            ngrams % 256 ** (depth + 1), return_inverse=True
        )
        contexts, context_indices = np.unique(symbols >> 8, return_inverse=True)
        counts = np.bincount(symbol_indices, ngram_counts)
        lower_order_counts = counts * 0
        if depth:
            lower_order_counts = levels[-1]["counts"][
                _find(levels[-1]["symbols"], symbols % 256**depth)
            ]
        level = {
            "counts": counts,
            "distinct": np.bincount(context_indices),
            "total": np.bincount(context_indices, counts),
            # The count excluded from the next shorter context after an escape from this one.
            "excluded": np.bincount(context_indices, lower_order_counts),
        }
        padded_level = {name: np.append(values, 0) for name, values in level.items()}
        levels.append({"symbols": symbols, "contexts": contexts, **padded_level})
    return levels


def _find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is absent."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def _compute_ngram_bits(
    levels: list[dict[str, np.ndarray]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte, given the preceding bytes."""
    probability = np.ones(len(ngrams))
    uncoded = np.arange(len(ngrams))
    excluded = np.zeros(len(ngrams))
    for depth, level in reversed(list(enumerate(levels))):
        symbols = ngrams[uncoded] & (256 ** (depth + 1) - 1)
        context = _find(level["contexts"], symbols >> 8)
        count = level["counts"][_find(level["symbols"], symbols)]
        escapes = level["distinct"][context]
        # An unseen context is skipped at no cost.
        weight = np.maximum(np.where(count > 0, count, escapes), 1)
        probability[uncoded] *= weight / np.maximum(
            level["total"][context] - excluded + escapes, 1
        )
        uncoded = uncoded[count == 0]
        excluded = level["excluded"][context[count == 0]]
    probability[uncoded] /= 256 - levels[0]["distinct"][0]
    return -np.log2(probability)


def _compute_code_lengths(texts: pa.StringArray, trees: list, order: int) -> np.ndarray:
    """Return code lengths in bits, indexed by language and text.

    Within a chunk, each distinct n-gram is scored only once per tree.
    """
    bits = np.zeros((len(trees), len(texts)))
    for ngrams, offsets in _extract_ngrams(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        for lang_bits, tree in zip(bits, trees):
            lang_bits[non_empty] += np.add.reduceat(
                _compute_ngram_bits(tree, distinct_ngrams)[codes], offsets[non_empty]
            )
    return bits
