"""Tests for boilerplate removal, checked against exact distinct site counts."""

from pyspark.sql import functions as F

from barograph.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from tests.builders import values
from tests.llm.corpora import collect_by_doc_id, make_documents_df

PAGES = [
    ("a", "Notice\nfirst\n\nOwn menu\nNotice"),
    ("a", "Own menu\n\nsecond\nOn two"),
    ("a", "Own menu\nthird"),
    ("b", " Notice\t\r\nOn two\n"),
    ("", "\nNotice"),
    (None, "On two\nNotice"),
    ("c", None),
]


def test_removes_only_lines_meeting_min_distinct_sites(spark):
    sites, texts = zip(*PAGES)
    docs = make_documents_df(spark, texts, source=sites)
    expected = [
        ("first\n\nOwn menu", 2),
        *[(text, 0) for text in texts[1:3]],
        ("On two\n", 1),
        ("", 1),
        ("On two", 1),
        (None, 0),
    ]
    assert (
        collect_by_doc_id(
            remove_boilerplate(docs, min_sites=3), "text", "n_removed_lines"
        )
        == expected
    )

    expected[4] = (texts[4], 0)
    with_duplicates_kept = remove_boilerplate(docs, min_sites=3, spare_copies=True)
    assert (
        collect_by_doc_id(with_duplicates_kept, "text", "n_removed_lines") == expected
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    """Line n appears on n sites, and a 64-register sketch has about 13% relative error."""
    lines = spark.range(1, 700).select(
        F.col("id").alias("line_hash"),
        F.explode(F.sequence(F.lit(1), "id")).alias("number"),
    )
    lines = lines.union(lines).withColumn("site", F.xxhash64("line_hash", "number"))
    assert values(
        find_boilerplate_lines(lines, 200, sketch_bits=6), "line_hash"
    ) == list(range(200, 700))
