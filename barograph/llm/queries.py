"""Queries that run each operator on a corpus directory, reducing large outputs to counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.boilerplate import remove_boilerplate
from barograph.llm.bpe import encode_texts
from barograph.llm.corpus import read_corpus, resolve_tokenizer_path, text_or_empty
from barograph.llm.decontamination import find_contamination, flag_contaminated
from barograph.llm.jaccard import group_near_duplicates
from barograph.llm.language import identify_languages, train_language_model
from barograph.llm.quality import classify_quality
from barograph.llm.secret_scan import GENERIC_RULES, scan_secrets
from barograph.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def summarise_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-document counts and a digest of the `base_kinds` spans, plus all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    spans_df = scan_secrets(read_corpus(spark, data_dir).select("doc_id", "text"))
    return summarise_spans(spans_df, [rule.kind for rule in GENERIC_RULES])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's calibrated quality filter."""
    classified_df = classify_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return classified_df.drop("stratum", "signals")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    flagged_df = flag_contaminated(
        docs, find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "is_reparameterised"
    )


def is_held_out() -> Column:
    """Flag the third of documents held out from language model training; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the `held_out` documents."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    texts_df = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts_df, model, keep_text=False)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with the lines shared by many sources removed."""
    return remove_boilerplate(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    docs = read_corpus(spark, data_dir).select("doc_id", n_bytes, "text")
    counts_df = count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles, and the lowest id in its group of near duplicates."""
    return group_near_duplicates(read_corpus(spark, data_dir))
