"""Scan texts for credentials using a trigram index.

Each rule's regex is compiled to a Boolean trigram query. The index returns candidate documents, and
the regex runs only on those. Rules with no required trigrams fall back to a full scan.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from barograph.llm.batches import map_batches, slice_batches, get_texts
from barograph.llm.spans import SPANS_TYPE
from barograph.llm.trigram_index import build_index, find_candidates, posting_key
from barograph.llm.trigram_queries import MATCH_ALL, build_trigram_query
from barograph.operators.bloom import bloom_filter_join
from barograph.session import stage


@dataclass(frozen=True)
class SecretRule:
    """A regex rule reporting leftmost non-overlapping matches whose `group` meets `min_length`."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield (kind, start, end) for each full match whose `group` meets `min_length`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *(basic|bearer) +[\w.~+/=-]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `spans` column with all rule matches, ordered by start offset and then rule order.

    `index` is a precomputed `build_index` result for these documents. If omitted, postings are built
    for just the trigrams the rules need. Only candidate texts are shuffled. Null or empty texts have
    no spans. Duplicate rows and other columns are preserved.
    """
    queries = {
        str(rule_id): build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    full_scan_ids = [rule_id for rule_id in queries if rule_id not in indexed_queries]

    # Until verification, `spans` holds the IDs of the rules that the row may match.
    annotated_df = docs.drop("spans").withColumn(
        "spans", F.lit(None).cast("array<string>")
    )
    if indexed_queries:
        if index is None:
            index = build_index(
                docs, set().union(*[q.trigrams() for q in indexed_queries.values()])
            )
        candidates_df = stage(
            find_candidates(index, indexed_queries), "secret-candidates"
        )
        annotated_df = bloom_filter_join(
            docs, posting_key(), candidates_df.toDF("key", "spans"), "left"
        )

    spans_field = StructField("spans", DataType.fromDDL(SPANS_TYPE))
    spans_arrow_type = to_arrow_type(spans_field.dataType)

    def find_spans(text: str, rule_ids: list[str] | None) -> list[tuple]:
        applicable_rules = [
            rules[rule_id]
            for rule_id in sorted(map(int, full_scan_ids + (rule_ids or [])))
        ]
        spans = [span for rule in applicable_rules for span in rule.spans(text)]
        return sorted(spans, key=lambda span: span[1])

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans = list(
                map(
                    find_spans, get_texts(batch).to_pylist(), batch["spans"].to_pylist()
                )
            )
            yield batch.drop_columns(["spans"]).append_column(
                "spans", pa.array(spans, spans_arrow_type)
            )

    return map_batches(
        annotated_df,
        verify_candidates,
        StructType([*docs.drop("spans").schema, spans_field]),
    )
