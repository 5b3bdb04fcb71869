"""Tests for secret scanning against a brute-force search. All credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barograph.llm.queries import summarise_spans
from barograph.llm.secret_scan import RULES, SecretRule, scan_secrets
from barograph.llm.spans import redact
from barograph.llm.trigram_index import build_index, find_candidates, posting_key
from barograph.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SLICE_FILLER,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)

SECRETS = [
    'PassWord = "hunter2x"',
    "API_KEY:abcdef apikey: abcde",
    "to\N{KELVIN SIGN}en=abcdefgh",
    "secret' : 'a.b-c_d/e+f=",
    "token=" + "0123456789abcdef" * 2,
    "AKIA" + "X" * 16,
    "AKIA" + "X" * 15,
    "f" * 23,
    "ghp_" + "x" * 36,
    "xoxb-0000000000-made-up",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END",
    "https://someone:madeup@host.invalid/",
]


def satisfies(term: TrigramQuery | bytes, text: str) -> bool:
    if isinstance(term, bytes):
        return term in text.encode().lower()
    return (all if term.needs_all else any)(
        satisfies(subterm, text) for subterm in term.terms
    )


def searched(text: str | None, rules=RULES) -> list[tuple]:
    spans = [span for rule in rules for span in rule.spans(text or "")]
    return sorted(spans, key=lambda span: span[1])


regex_strategy = st.recursive(
    st.sampled_from(
        ["a", "B", "cd", "abc", "é", "[ab]", "[a-z]", "[^a]", ".", r"\d", "(?i:kS)"]
    ),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=5).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{4,5}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None, database=None)
@given(regex_strategy, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert satisfies(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {b"aki", b"kia"}
    assert build_trigram_query("(abc)?|xyz") == MATCH_ALL


def test_scan_secrets_matches_brute_force(spark):
    rng = Random(1)
    texts_with_secrets = [
        f"{random_text(rng, 9)} 🙂 {secret} {rng.choice(SECRETS)}" for secret in SECRETS
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *SECRETS,
        SLICE_FILLER,
        *texts_with_secrets,
        "x" * (2**21 - 2) + "token=abcdef",
    ]
    assert collect_by_doc_id(
        scan_secrets(make_documents_df(spark, texts)), "spans"
    ) == list(map(searched, texts))


def test_prebuilt_index_supports_new_rules_and_returns_only_candidates(spark):
    texts = ["a needle", "nee eed edl dle", "need", "le", None]
    docs = make_documents_df(spark, texts)
    rules = [SecretRule("needle", "needle")]
    index = build_index(docs)
    candidates_df = find_candidates(index, {"needle": build_trigram_query("needle")})
    assert (
        collect_by_doc_id(
            docs.withColumn("key", posting_key()).join(candidates_df, "key"), "text"
        )
        == texts[:2]
    )
    assert collect_by_doc_id(scan_secrets(docs, rules, index), "spans") == [
        searched(t, rules) for t in texts
    ]


@pytest.fixture(scope="module")
def found(spark):
    texts = ["é token=" + "a" * 24 + " ghp_" + "x" * 36 + ".", "token=short", None]
    return scan_secrets(make_documents_df(spark, texts))


def test_summary_counts_and_hashes_only_base_kinds(found):
    summary_df = summarise_spans(found, ["assign", "access", "hex"])
    base_spans = "assign:2:32,hex:8:32"
    empty_summary = (0, 0, 0, sha256().hexdigest(), "")
    assert collect_by_doc_id(summary_df, *summary_df.columns[1:]) == [
        (
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + ",github:33:73",
        ),
        empty_summary,
        empty_summary,
    ]


def test_redaction_merges_overlapping_spans(found):
    assert collect_by_doc_id(redact(found), "text") == [
        "é [ASSIGN] [GITHUB].",
        "token=short",
        None,
    ]
