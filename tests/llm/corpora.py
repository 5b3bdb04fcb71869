"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from barograph.llm.batches import SLICE_BYTES
from tests.builders import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

SYLLABLES = "th an er in on re ed nd ha ble"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nTwo  words\n",
    "No-break\N{NO-BREAK SPACE}space, next\x85line, \x1cseparator and a \x00 byte",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ cafe\N{COMBINING ACUTE ACCENT} ﬁn ½ ٣ 東京 한국어",
    "🙂👩‍👩‍👧 𝒜 \U0010ffff \N{REPLACEMENT CHARACTER}",
    "it's IT'S we'll ''ve 12345 ...!? a</w>b",
    "a  <|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
]
# Exceeds SLICE_BYTES, so subsequent texts are processed in a later slice of the batch.
SLICE_FILLER = "filler " * (SLICE_BYTES // 6)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0. Pass extra columns as lists."""
    rows = [
        {"doc_id": doc_id, "text": text, **dict(zip(columns, extra_values))}
        for doc_id, (text, *extra_values) in enumerate(zip(texts, *columns.values()))
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def random_words(rng: Random, n_words: int, syllables: str = SYLLABLES) -> list[str]:
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)]


def random_text(rng: Random, n_words: int, **options: str) -> str:
    return " ".join(random_words(rng, n_words, **options))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, ordered by `doc_id`."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def count_doc_ids(df: DataFrame) -> Counter:
    return Counter(row.doc_id for row in df.collect())
