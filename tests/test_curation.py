"""Tests for loading, rewriting and serving the curated table."""

import json
from collections import Counter

import pytest

from barograph import schemas
from barograph.plans.curation import serving
from barograph.plans.quality.raw import quarantine_objects
from barograph.schemas import CELSIUS
from barograph.sources.partitioned import PartitionedTable
from tests.builders import (
    time_at,
    make_curated_row,
    make_document,
    make_df,
    object_key,
    make_raw_object,
    values,
)
from tests.stops import read_stored_files


def make_raw_objects_df(spark, *rows: tuple):
    records = [
        make_raw_object(name, time_at(hour), payload) for name, hour, payload in rows
    ]
    return make_df(spark, records, schemas.RAW_OBJECTS_SCHEMA)


def curated(spark, *rows: tuple):
    records = [
        make_curated_row(name, time_at(issue_hour), time_at(valid_hour), value)
        for name, issue_hour, valid_hour, value in rows
    ]
    return make_df(spark, records, schemas.CURATED_SCHEMA)


def count_files_per_partition(table: PartitionedTable) -> list[int]:
    paths = values(table.read().select("_metadata.file_path").distinct(), "file_path")
    return sorted(Counter(path.rpartition("/")[0] for path in paths).values())


def test_upsert_rewrites_only_changed_day_and_bucket(spark, store):
    table = serving.get_serving_table(store)
    unchanged_rows = [(name, 0, 30, 0.0) for name in "bcdefgh"]
    serving.upsert_latest(
        table, curated(spark, ("a", 0, 1, 1.0), ("a", 0, 30, 2.0), *unchanged_rows)
    )
    files_before = set(read_stored_files(table.path, "*.parquet"))
    updates_df = curated(
        spark, ("a", -1, 1, 7.0), ("a", 1, 30, 3.0), ("a", -1, 31, 4.0)
    )

    assert values(serving.upsert_latest(table, updates_df), "action") == [
        "inserted",
        "updated",
    ]
    assert serving.upsert_latest(table, updates_df).isEmpty()
    assert values(table.read(), CELSIUS) == [0.0] * len(unchanged_rows) + [
        1.0,
        3.0,
        4.0,
    ]
    assert (
        len(files_before) > 4
        and len(files_before - set(read_stored_files(table.path, "*.parquet"))) == 1
    )


def test_invalid_objects_are_quarantined_with_payload(spark, store):
    quarantine = store.table("quarantine")
    quarantine_objects(
        make_raw_objects_df(spark, ("a", 0, make_document([1.0])), ("b", 0, "{")),
        quarantine,
    )
    assert values(quarantine.read(), "object_key", "payload", "status") == [
        (object_key("b", time_at()), "{", "not_json")
    ]
