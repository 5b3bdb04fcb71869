"""Tests for the corpus queries and pipeline on sample data."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barograph.llm import queries
from barograph.llm.corpus import read_corpus, resolve_tokenizer_path
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.llm.corpora import collect_by_doc_id, make_documents_df, random_text
from tests.plain_sql import load_reference_sql


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[str]:
    return collect_by_doc_id(read_corpus(spark, data_dir), "text")


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_duckdb_sql(
        load_reference_sql(query.__name__), data_dir, ["documents"]
    )
    assert_same_rows(query(spark, data_dir), expected)


def test_round_trip_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for ids in (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
    ]
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert collect_by_doc_id(
        queries.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
    ) == [
        (len(text.encode()), count, count > 512) for text, count in zip(texts, counts)
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(16)
    clean_texts = [random_text(rng, 80) for _ in range(12)]
    syndicated_text = random_text(rng, 80)
    benchmark_item = random_text(rng, 20)
    texts = [
        *[f"{text}\nAll rights reserved" for text in clean_texts],
        *[syndicated_text] * 12,
        f"{clean_texts[0]} thaner",
        f"{random_text(rng, 60)} {benchmark_item}",
        "1234 5678",
        None,
    ]
    docs = make_documents_df(
        spark, texts, lang=["en"] * 99, source=[f"site {n % 12}" for n in range(99)]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    assert collect_by_doc_id(result_df, "token_ids") == [
        tokenizer.encode(t).ids for t in [*clean_texts, syndicated_text]
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    assert (
        stripped_df.dtypes == docs.dtypes
        and stripped_df.filter("n_chars <> length(text)").isEmpty()
    )
