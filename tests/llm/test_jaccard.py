"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barograph.llm import jaccard
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while unconverged_edges := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in unconverged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-threshold clusters, chains of edits, texts from a two-word vocabulary and boundary cases."""
    rng, word_lists = Random(13), []
    for size in (6, 12, 40, 70, 100):
        original = edited = random_words(rng, size)
        for _ in range(25):
            edited = apply_random_edits(rng, edited, 1)
            word_lists += [edited, apply_random_edits(rng, original, rng.randint(0, 4))]
    word_lists += [rng.choices("ab", k=rng.randint(1, 50)) for _ in range(80)]
    unique_words = [f"n{i}" for i in range(44)]
    word_lists += [
        unique_words,
        unique_words[:34],
        unique_words[15:],
        unique_words[11:],
    ]
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É",
        "é",
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_near_duplicate_groups_match_brute_force(spark, texts, width, percent):
    sets = [make_shingles(text, width) for text in texts]
    expected = zip(
        map(len, sets),
        label_connected_components(len(sets), brute_force_similar_pairs(sets, percent)),
    )
    groups_df = jaccard.group_near_duplicates(
        make_documents_df(spark, texts), width, percent
    )
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == list(expected)


def test_join_returns_each_similar_pair_exactly_once(spark, texts, many_small_tasks):
    pairs_df, members_df = jaccard.find_similar_pairs(make_documents_df(spark, texts))
    sets = [make_shingles(text, 5) for text in texts]
    set_by_digest = dict(
        zip(map(bytes, collect_by_doc_id(members_df, "set_digest")), sets)
    )
    actual = [
        (set_by_digest[bytes(a)], set_by_digest[bytes(b)], similarity)
        for a, b, similarity in pairs_df.collect()
    ]
    expected = {
        frozenset([sets[i], sets[j]])
        for i, j in brute_force_similar_pairs(sets, 75)
        if sets[i] != sets[j]
    }
    assert (
        len(actual) == len(expected)
        and {frozenset(pair[:2]) for pair in actual} == expected
    )
    assert all(similarity == len(a & b) / len(a | b) for a, b, similarity in actual)


def test_large_cluster_deduplicates_to_one_row_with_few_verifications(spark):
    rng = Random(14)
    original = random_words(rng, 120)
    near_duplicates = [
        " ".join(apply_random_edits(rng, original, 2)) for _ in range(1500)
    ]
    docs = make_documents_df(
        spark,
        [*near_duplicates, "alone", None, None],
        doc_id=[None, *range(1499, 0, -1), None, 7, 7],
    )
    original_verify = jaccard._PrefixJoin.verify
    verified_pairs = []

    def verify_spy(join, pairs):
        verified_pairs.extend(tuple(row.pair) for row in pairs.collect())
        return original_verify(join, pairs)

    with patch.object(jaccard._PrefixJoin, "verify", verify_spy):
        deduplicated_df = jaccard.drop_near_duplicates(
            docs.union(docs.filter("doc_id = 1"))
        )

    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (1, near_duplicates[-1]),
        (7, None),
        (7, None),
    ]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(near_duplicates)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 40))] * 2, st.integers(0, 4))
def test_suffix_filter_never_underestimates_overlap(left, right, depth):
    bound = jaccard.overlap_upper_bound(sorted(left), sorted(right), depth)
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_filter_prunes_sets_that_diverge_after_prefix():
    assert jaccard.overlap_upper_bound([0, *range(10, 30)], [0, *range(25, 45)], 2) < 10
