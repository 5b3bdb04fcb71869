"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import pytest

from barograph.llm.pii import SpanModel, detect_pii, train_span_model
from barograph.llm.spans import SPANS_TYPE, redact
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SLICE_FILLER,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)

LABELLED_SCHEMA = f"text string, spans {SPANS_TYPE}"
# (preceding context word, value template, PII kind or None if the value is not PII)
PII_FORMATS = [
    ("call", "###-###-####", "telephone"),
    ("part", "###-###-####", None),
    ("born", "1#/0#/19##", "birthday"),
    ("published", "1#/0#/19##", None),
    ("and", "###-##-####", "ssn"),
    ("and", "0.#########", None),
]


def generate_examples(seed: int, count: int) -> list[tuple[str, list]]:
    rng, examples = Random(seed), []
    for _ in range(count):
        context_word, template, kind = rng.choice(PII_FORMATS)
        prefix = f"{random_text(rng, 5)} {context_word} "
        value = re.sub("#", lambda _: rng.choice("0123456789"), template)
        spans = [(kind, len(prefix), len(prefix + value))] if kind else []
        examples.append((f"{prefix}{value} {random_text(rng, 5)}", spans))
    return examples


def validated(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) < 256,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return train_span_model(
        spark.createDataFrame(
            [*generate_examples(8, 900), (None, None)], LABELLED_SCHEMA
        )
    )


def test_validated_formats_match_reference_regex_search(spark):
    rng = Random(9)
    fragments = [
        "4111 1111-1111 1111",
        "a@b.c",
        "0.00255.1.",
        "256",
        "+1 (2",
        *"1234..@_é٣+- x",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts[:200], SLICE_FILLER, *fuzz_texts[200:]]
    untrained_model = train_span_model(spark.createDataFrame([], LABELLED_SCHEMA))
    expected = list(map(validated, texts))
    assert (
        collect_by_doc_id(
            detect_pii(make_documents_df(spark, texts), untrained_model), "spans"
        )
        == expected
    )
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4


def test_model_uses_context_to_distinguish_pii_in_unseen_texts(spark, model):
    texts, expected_spans = zip(*generate_examples(10, 300))
    actual_spans = collect_by_doc_id(
        detect_pii(make_documents_df(spark, texts), model), "spans"
    )
    assert sum(
        actual == expected for actual, expected in zip(actual_spans, expected_spans)
    ) >= 0.98 * len(texts)


def test_validated_spans_ignore_context_and_suppress_nested_spans(spark, model):
    texts = [
        "part 10.0.0.1, call +1 555-010-4477 or x@example.org.",
        "@" + "a1" * 200_000 + " " + "7" * 200_000,
    ]
    detected_df = detect_pii(make_documents_df(spark, texts), model)
    assert [span.kind for span in collect_by_doc_id(detected_df, "spans")[0]] == [
        "email",
        "ip",
        "phone",
    ]
    assert collect_by_doc_id(redact(detected_df), "text") == [
        "part [IP], call [PHONE] or [EMAIL].",
        texts[1],
    ]
