"""Tests for language identification: code lengths against a byte-level reference coder, and held-out accuracy."""

from collections import Counter, defaultdict
from math import log2
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from barograph.llm.corpus import read_corpus
from barograph.llm.language import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from barograph.llm.queries import language_predictions
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)

SYLLABLES = {"north": "sch ge ein ü keit er", "south": "ción ra ñ os ie er"}


@pytest.fixture(scope="module")
def lessons() -> list[tuple[str, str]]:
    rng = Random(11)
    return [
        (random_text(rng, 30, syllables=s), lang)
        for lang, s in [*SYLLABLES.items()] * 10
    ]


@pytest.fixture(scope="module")
def labelled(spark, lessons):
    texts, langs = zip(*lessons, (None, "north"), ("", "silent"), ("unlabelled", None))
    return make_documents_df(spark, texts, lang=langs)


def iter_ngram_contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for position in range(order, len(padded)):
        yield [
            padded[position - depth : position] for depth in range(order, -1, -1)
        ], padded[position]


def reference_code_length(lessons: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for sample in lessons for step in iter_ngram_contexts(sample, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_ngram_contexts(text, order):
        excluded = set()
        for byte_counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, lessons, labelled, order):
    texts = [
        "e",
        "er",
        "schge ración",
        *EDGE_CASE_TEXTS[3:],
        random_text(Random(12), 50),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, texts), train_language_model(labelled, order)
    )
    for text, row in zip(
        texts, collect_by_doc_id(predictions_df, "lang_pred", "score", "bits_per_byte")
    ):
        bits = {
            lang: reference_code_length(
                [sample for sample, label in lessons if label == lang], text, order
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        assert row == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits[best_lang] / len(text.encode())),
        )


def test_long_text_is_not_truncated_and_texts_without_letters_are_dropped(
    spark, labelled
):
    model = train_language_model(labelled, documents_per_language=8, max_grams=400)
    docs = make_documents_df(
        spark, [None, "", "12 + 3 🙂", "ración " * 200_000 + "schkeit " * 600_000]
    )
    assert collect_by_doc_id(identify_languages(docs, model), "lang_pred", "score") == [
        *[("und", 0.0)] * 3,
        ("north", 1.0),
    ]
    assert values(filter_identified_languages(docs, model), "doc_id") == [3]


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(spark, ["same", "same"], lang=["b", "a"])
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = language_predictions(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", F.expr("lang = lang_pred")
    ).collect()
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in rows
    )
    correct_flags = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(correct_flags) >= 0.97 * len(correct_flags)
