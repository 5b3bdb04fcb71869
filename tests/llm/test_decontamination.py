"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

from random import Random

import pytest

from barograph.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from barograph.llm.templates import NAME, NUMBER, PLAIN, UNIT, get_slot_type
from tests.builders import make_df, values
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    random_words,
)

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and {1} walks {4} {5} to the harbour. "
    "How much farther does {2} walk than the other one?"
)


def make_benchmark_df(spark, *texts: str | None):
    return make_df(
        spark,
        [{"item_id": n, "text": text} for n, text in enumerate(texts)],
        ITEMS_SCHEMA,
    )


@pytest.mark.parametrize(
    ("kind", "examples"),
    [
        (NUMBER, "7 1,200.5 Twelve"),
        (UNIT, "km Miles $"),
        (NAME, "Ada Åse"),
        (PLAIN, "The is LOUD"),
    ],
)
def test_get_slot_type_classifies_words(kind, examples):
    assert {get_slot_type(word) for word in examples.split()} == {kind}


def test_reparameterised_items_are_flagged_only_when_slots_are_consistent(spark):
    item = QUESTION_TEMPLATE.format("Ada", "Bo", "Ada", 12, 5, "km")
    cases = {
        item: (True, False),
        item.upper().replace(" ", " \n| "): (True, False),
        QUESTION_TEMPLATE.format("Cy", "Dee", "Cy", "seven", 2.5, "miles"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Cy", "Dee", "Eve", 7, 2, "miles"): (False, None),
        QUESTION_TEMPLATE.format("Cy", "Cy", "Cy", 7, 2, "miles"): (False, None),
        "Ada walks 12 km. Bo stays at home, far from the market and the harbour.": (
            False,
            None,
        ),
    }
    rng = Random(5)
    docs = make_documents_df(
        spark,
        [f"{random_text(rng, 30)} {text} {random_text(rng, 30)}" for text in cases],
    )

    matches_df = find_contamination(
        docs, make_benchmark_df(spark, item, item, None, "", "the market")
    )

    flagged_df = flag_contaminated(docs, matches_df)
    assert collect_by_doc_id(flagged_df, "contaminated", "is_reparameterised") == list(
        cases.values()
    )
    assert (
        collect_by_doc_id(flagged_df, "n_items", "item_id", "coverage")[:3]
        == [(1, 0, 1.0)] * 3
    )
    assert values(drop_contaminated(docs, matches_df), "doc_id") == [3, 4, 5]


def test_find_contamination_matches_brute_force(spark, many_small_tasks):
    rng = Random(6)
    instruction = random_words(rng, 15)
    items = [random_words(rng, size) for size in (5, 7, 8, 20, 60)]
    items += [instruction + random_words(rng, size) for size in (4, *[30] * 18)]
    texts = [random_words(rng, 20) + instruction]
    for item in items * 4:
        start = rng.choice([0, rng.randrange(len(item))])
        texts.append(random_words(rng, 9) + item[start : start + rng.randint(5, 30)])

    def make_ngrams(words: list[str], width: int) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def is_contaminated(item: list[str], text: list[str]) -> bool:
        width = min(len(item), 8)
        hits = [
            (i, ngram)
            for i, ngram in enumerate(make_ngrams(item, width))
            if ngram in make_ngrams(text, width)
        ]
        rare_hits = [
            (i, ngram)
            for i, ngram in hits
            if sum(ngram in make_ngrams(other, 8) for other in items) <= 16
        ]
        covered, rare_covered = [
            {i + j for i, _ in matches for j in range(width)}
            for matches in (hits, rare_hits)
        ]
        return 2 * len(covered) >= len(item) or len(rare_covered) >= 13

    docs = make_documents_df(spark, map(" ".join, texts))
    matches_df = find_contamination(
        docs, make_benchmark_df(spark, *map(" ".join, items))
    )
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if is_contaminated(item, text)
    ]
    assert values(matches_df, "key.doc_id", "item_id") == expected
    assert [item_id for doc_id, item_id in expected if doc_id == 0] == [5]


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, [random_text(Random(7), 30)]), make_benchmark_df(spark)
    ).isEmpty()
