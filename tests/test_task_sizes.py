"""Tests that the data a task holds in memory stays bounded as the table grows."""

import re
from collections.abc import Callable
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barograph import schemas
from barograph.operators import grouping
from barograph.operators.readings import verified_forecasts
from barograph.plans.ingestion import archive
from barograph.plans.quality import loads, stores, temperatures
from barograph.plans.steps import responses
from barograph.sources.file_jobs import run_tasks
from barograph.streaming.forecasts import find_large_revisions
from tests.builders import (
    time_at,
    make_curated_row,
    make_document,
    make_df,
    make_raw_object,
    make_response,
    values,
)

SMALL_BATCH_BYTES = 5_000_000


@F.arrow_udf(StringType())
def batch_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([str(texts.nbytes)] * len(texts))


def make_large_objects_df(spark: SparkSession, count: int) -> DataFrame:
    """Return synthetic objects of 500 KB each in a single partition."""
    return spark.range(count, numPartitions=1).selectExpr(
        "string(id) AS object_key", "rpad(string(id), 500000, ' ') AS payload"
    )


def test_archiving_limits_arrow_batch_size_in_any_session(spark, tmp_path):
    session = spark.newSession()
    objects_df = make_large_objects_df(
        session, 20 * max(8, spark.sparkContext.defaultParallelism)
    )
    run_tasks(
        objects_df.select(
            F.assert_true(batch_bytes("payload").cast("int") < SMALL_BATCH_BYTES)
        )
    )

    objects_df.write.parquet(str(tmp_path / "raw_objects.parquet"))
    make_df(session, [], schemas.RESPONSES_SCHEMA).write.parquet(
        str(tmp_path / "fetch_responses.parquet")
    )
    with patch.object(archive, "digest_of", batch_bytes):
        batch_sizes = values(
            archive.raw_archive_write(session, str(tmp_path)), "file_digest"
        )
    assert max(map(int, batch_sizes)) < SMALL_BATCH_BYTES


def test_digest_audit_limits_arrow_batch_size_in_any_session(spark):
    session = spark.newSession()
    with patch.object(stores, "digest_of", batch_bytes):
        audit_df = stores.audit_digests(
            make_large_objects_df(session, 40), make_df(session, [], schemas.LOG_SCHEMA)
        )
    assert max(map(int, values(audit_df, "actual_digest"))) < SMALL_BATCH_BYTES


@pytest.fixture
def shuffles_of(capsys, monkeypatch) -> Callable[[DataFrame], list[int]]:
    """Set ROWS_PER_TASK to 1 and return a function listing each shuffle's partition count, last shuffle first."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1)

    def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
        df.explain()
        plan = capsys.readouterr().out
        return list(
            map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan))
        )

    return get_shuffle_partition_counts


def make_hourly_curated_df(spark: SparkSession, count: int) -> DataFrame:
    rows = [
        make_curated_row("a", time_at(), time_at(hour), 1.0) for hour in range(count)
    ]
    return make_df(spark, rows, schemas.CURATED_SCHEMA)


def test_load_audit_sizes_shuffle_by_row_count(spark, shuffles_of):
    objects_df = make_df(
        spark,
        [make_raw_object("a", time_at(), make_document([1.0] * 70))],
        schemas.RAW_OBJECTS_SCHEMA,
    )
    audit_df = loads.audit_loads(objects_df, make_hourly_curated_df(spark, 60))
    assert 130 in shuffles_of(audit_df)
    assert values(audit_df, "matching_rows", "missing_rows", "extra_rows") == [
        (60, 10, 0)
    ]


def test_revision_detection_uses_one_shuffle_sized_by_row_count(spark, shuffles_of):
    assert shuffles_of(find_large_revisions(make_hourly_curated_df(spark, 130))) == [
        130
    ]


def test_forecast_verification_uses_one_shuffle_sized_by_row_count(spark, shuffles_of):
    assert shuffles_of(verified_forecasts(make_hourly_curated_df(spark, 130))) == [130]


def test_completeness_check_sizes_shuffle_by_row_count(spark, shuffles_of):
    completeness_df = temperatures.check_completeness(
        make_hourly_curated_df(spark, 70).union(make_hourly_curated_df(spark, 60))
    )
    assert shuffles_of(completeness_df)[1:] == [130]
    assert values(completeness_df, "row_count", "repeated_rows", "filled_hours") == [
        (130, 60, 70)
    ]


def test_canonical_json_compares_only_potential_duplicates(
    spark, tmp_path, shuffles_of
):
    rows = [make_response(1, "a", time_at(), '{"b": 1}')] * 129 + [
        make_response(1, "a", time_at(), "{}")
    ]
    rows += [
        make_response(2, "a", time_at(), "{ }"),
        make_response(3, "a", time_at(), None),
    ]
    make_df(spark, rows, schemas.RESPONSES_SCHEMA).write.parquet(
        str(tmp_path / "fetch_responses.parquet")
    )
    with patch.object(responses, "DOCUMENTS_PER_TASK", 1):
        canonical_df = responses.canonical_json(spark, str(tmp_path))
    assert 130 in shuffles_of(canonical_df)
    assert values(canonical_df, "response_id", "payload") == [
        (1, '{"b":1}'),
        (1, "{}"),
        (2, "{}"),
    ]
