"""Tests for quality signals against a Python reference, and for the risk guarantee on held-out texts."""

import json
import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from barograph.llm.quality import binomial_cdf, calibrate_cutoffs, classify_quality
from barograph.llm.quality_signals import compute_quality_signals
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    random_words,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_python_reference(spark):
    rng = Random(2)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "1",
        "a\x01",
        "é#",
        "<🙂>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)
    ]
    unique_words = [f"w{i}" for i in range(45)]
    boundary_texts = [
        " ".join(unique_words + unique_words[:15]),
        " ".join(unique_words + unique_words[:16]),
        "x " * 100_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *boundary_texts,
        random_text(rng, 49),
        random_text(rng, 50),
        "a a a a",
    ]
    signals_df = compute_quality_signals(make_documents_df(spark, texts), "doc_id")
    assert collect_by_doc_id(signals_df, *COUNT_COLUMNS) == list(map(counted, texts))


@pytest.mark.parametrize(("k", "n"), [(0, 0), (0, 59), (3, 100), (7, 7), (4100, 8300)])
def test_binomial_cdf_matches_exact_value(spark, k, n):
    inverse_p = 2 if n > 1000 else 20
    expected = Fraction(
        sum(comb(n, i) * (inverse_p - 1) ** (n - i) for i in range(k + 1)), inverse_p**n
    )
    cdf_col = binomial_cdf(F.lit(k).cast("long"), F.lit(n).cast("long"), 1 / inverse_p)
    assert spark.range(1).select(cdf_col).first()[0] == pytest.approx(
        float(expected), rel=1e-8
    )


def test_low_quality_documents_are_rejected_only_in_strata_with_enough_labels(
    spark, capsys
):
    rng = Random(3)
    formatters = [" ".join] * 6 + ["### ".join, lambda words: " ".join(words).upper()]
    texts = [formatters[i % 8](random_words(rng, 70)) for i in range(1000)]
    langs = ["rare" if i < 24 else [None, "en"][i // 8 % 2] for i in range(1000)]
    rows = [{"doc_id": i, "quality": int(i % 8 < 6)} for i in range(800)]
    edge_case_rows = [
        {"doc_id": None, "quality": 0},
        {"doc_id": 900},
        {"doc_id": 24, "quality": 0},
    ]
    labels_df = make_df(spark, rows + rows[:50] + edge_case_rows, LABELS_SCHEMA)

    classified_df = classify_quality(
        make_documents_df(spark, texts, lang=langs), labels_df
    )

    assert collect_by_doc_id(classified_df, "kept") == [
        i % 8 < 6 or i < 24 for i in range(1000)
    ]
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_cutoffs_bound_risk_per_stratum(spark):
    """Signals of good documents are uniform up to a per-stratum maximum, so a cutoff's true risk is known."""
    max_signals = {"plain": 0.2, "ornate": 0.5}
    stratum = F.when(F.col("id") % 10 == 0, "ornate").otherwise("plain")
    is_good = F.pmod(F.hash("id"), F.lit(2)) == 0
    uniform = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000
    good_signal = (
        uniform
        * F.from_json(F.lit(json.dumps(max_signals)), "map<string, double>")[stratum]
    )
    signals_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        stratum.alias("stratum"),
        F.xxhash64("id").alias("text_hash"),
        F.lit(False).alias("base_failed"),
        F.array(F.when(is_good, good_signal).otherwise(0.25 + 0.75 * uniform)).alias(
            "signals"
        ),
        is_good.cast("int").alias("quality"),
    )

    cutoff_rows = calibrate_cutoffs(signals_df.drop("quality"), signals_df).collect()

    cutoffs = {row.stratum: row.cutoffs[0] for row in cutoff_rows}
    assert cutoffs["plain"] < 0.3
    assert all(
        1 - cutoffs[name] / max_signal <= 0.05
        for name, max_signal in max_signals.items()
    )
    assert all(row.p_value <= 0.05 / 2 for row in cutoff_rows)
