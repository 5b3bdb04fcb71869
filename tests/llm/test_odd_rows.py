"""Tests that operators and stages handle nulls, duplicates, very long texts, column name conflicts and empty input."""

from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from barograph.llm.boilerplate import remove_boilerplate
from barograph.llm.bpe import decode_ids, encode_texts
from barograph.llm.corpus import resolve_tokenizer_path
from barograph.llm.decontamination import find_contamination, flag_contaminated
from barograph.llm.jaccard import group_near_duplicates
from barograph.llm.language import identify_languages, train_language_model
from barograph.llm.pii import SpanModel, detect_pii
from barograph.llm.quality import classify_quality
from barograph.llm.queries import BYTE_TOKENIZER
from barograph.llm.secret_scan import scan_secrets
from barograph.llm.spans import redact
from barograph.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    count_doc_ids,
    random_text,
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """key _key spans decoded token_ids n_tokens score lang_pred others kept n_words stratum
    signals quality count site place n_lines n_removed_lines window item_id contaminated coverage
    n_shingles set_id component_id kind start candidates with.dot""".split()


def round_trip(docs: DataFrame) -> DataFrame:
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return decode_ids(encode_texts(docs, path), path)


def leaks_of_itself(docs: DataFrame) -> DataFrame:
    benchmark_df = docs.filter(F.length("text") < 1000).withColumn(
        "item_id", F.col("doc_id")
    )
    return flag_contaminated(docs, find_contamination(docs, benchmark_df))


OPERATORS = {
    "secrets": lambda docs: redact(scan_secrets(docs)),
    "quality": lambda docs: classify_quality(
        docs, docs.withColumn("quality", F.lit(1))
    ),
    "bpe": round_trip,
    "decontamination": leaks_of_itself,
    "personal data": lambda docs: redact(detect_pii(docs, SpanModel(None, {}))),
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "boilerplate": lambda docs: remove_boilerplate(docs, min_sites=2),
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER)
    ),
    "near duplicates": group_near_duplicates,
}


@pytest.fixture(scope="module")
def odd_docs(spark) -> DataFrame:
    # The email address and the credential are synthetic.
    sensitive_text = (
        "Write to a@example.org with the token=abcdefgh in one line\nand one more line"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(Random(15), 250_000),
        *[sensitive_text] * 5,
        "same id, other text",
    ]
    ids = [*range(len(texts) - 6), None, None, -1, -1, 2**62, -1]
    labels = [[None, "a", "b"][i % 3] for i in range(len(texts))]
    docs = make_documents_df(spark, texts, doc_id=ids, lang=labels, source=labels)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other")))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_handles_empty_input(odd_docs, name):
    result_df = OPERATORS[name](odd_docs)
    assert count_doc_ids(result_df) == count_doc_ids(odd_docs)
    assert len(set(result_df.columns)) == len(result_df.columns)

    empty_df = OPERATORS[name](odd_docs.filter(F.lit(False)))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    ("number", "dropped"),
    [(0, 3), (1, 0), (2, 4), (3, 5), (4, 0)],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_drops_only_targeted_rows(spark, odd_docs, tmp_path, number, dropped):
    """Three input texts have no letters, and five are duplicates that contain the benchmark item."""
    benchmark_df = spark.sql(
        "SELECT 0L AS item_id, 'in one line and one more line' AS text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    single_lang_col = F.nullif("lang", F.lit("b"))
    docs = odd_docs.withColumns(
        {"n_chars": F.lit(None).cast("long"), "lang": single_lang_col}
    )
    _, run_stage = corpus_pipeline.STAGES[number]

    result_df = run_stage(spark, docs, str(tmp_path))

    assert len(result_df.collect()) == docs.count() - dropped
    assert result_df.columns == docs.columns or run_stage is corpus_pipeline.tokenize
    assert run_stage(spark, docs.filter(F.lit(False)), str(tmp_path)).collect() == []
