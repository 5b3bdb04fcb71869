"""Convert raw documents to token ids: filter by language, clean, deduplicate, decontaminate, encode.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is
materialized as Parquet before the next stage starts, so no stage is recomputed.

The first stage drops null and empty texts; later stages pass them through. Duplicate rows remain
until the third stage, which keeps the lowest id. Texts are never truncated, extra columns are
preserved until the last stage, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import quoted
from barograph.llm.boilerplate import remove_boilerplate
from barograph.llm.bpe import encode_texts
from barograph.llm.corpus import read_corpus, resolve_tokenizer_path
from barograph.llm.decontamination import drop_contaminated, find_contamination
from barograph.llm.jaccard import drop_near_duplicates
from barograph.llm.language import filter_identified_languages, train_language_model
from barograph.llm.queries import WORD_TOKENIZER
from barograph.session import (
    SMALL_ARROW_BATCH_CONF,
    Scratch,
    build_session,
    set_missing_conf,
    stage,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that can't be classified as one of the corpus's labelled languages."""
    set_missing_conf(spark, SMALL_ARROW_BATCH_CONF)
    return filter_identified_languages(docs, train_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites. Whole-document duplicates are left to the next stage."""
    cleaned = remove_boilerplate(docs, spare_copies=True)
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*map(quoted, docs.columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark, verbatim or modified."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and SHA-256 digest of the decoded text."""
    set_missing_conf(spark, SMALL_ARROW_BATCH_CONF)
    texts = docs.select("doc_id", "lang", "source", "text")
    return (
        encode_texts(texts, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True)
        .withColumns(
            {
                "n_tokens": F.size("token_ids").cast("long"),
                "decoded_sha256": F.sha2("decoded", 256),
            }
        )
        .drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a corpus directory."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (final_stage_name, final_stage_fn) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage_fn in filter_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir), final_stage_name)


def main() -> None:
    """Run the pipeline on a corpus folder and write its result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
