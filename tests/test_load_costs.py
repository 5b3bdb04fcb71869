"""Tests that loads avoid redundant work per file, partition and document."""

import re
import time
from threading import Event, get_ident
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph import schemas
from barograph.operators.captures import build_archive_objects
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, VALID_TIME
from barograph.session import Scratch
from barograph.sources.file_jobs import concurrent_map
from barograph.sources.layout import PartitionLayout
from barograph.sources.partitioned import PartitionedTable
from tests.awkward_data import LOCATION_NAMES
from tests.builders import (
    time_at,
    make_curated_row,
    make_document,
    make_df,
    make_location,
    make_raw_object,
    make_response,
    values,
)
from tests.stops import local_path


@pytest.fixture
def responses(spark, store) -> DataFrame:
    """Configure one location and return two runs with different forecasts for the same day."""
    store.config.append(make_df(spark, [make_location(1, "a")], schemas.CONFIG_SCHEMA))
    rows = [
        make_response(hour, "a", time_at(hour), make_document([float(hour)] * hour))
        for hour in (1, 2)
    ]
    return make_df(spark, rows, schemas.RESPONSES_SCHEMA)


def forbid_spark_scans(table: PartitionedTable):
    """Patch `table.read` to fail if any row is read through Spark's native file scan."""
    original_read = table.read
    scan_guard = F.assert_true(
        F.col(schemas.SOURCE_FILE) == "", "scanned file by file"
    ).isNull()
    return patch.object(table, "read", lambda: original_read().filter(scan_guard))


def test_scan_matches_spark_sql_read_for_any_writer(spark, store):
    table = store.curated
    assert table.scan().isEmpty()
    names = [*LOCATION_NAMES, None, "a=b", "007", "東" * 1000, "~" + "0" * 64]
    rows = [
        make_curated_row(name, time_at(), valid_time, 1.0)
        for name in names
        for valid_time in (time_at(1), None)
    ]
    table.append(make_df(spark, rows, schemas.CURATED_SCHEMA))
    table.add_columns({"precipitation_mm": "double"})
    large_df = make_df(
        spark,
        [make_curated_row("crowd", None, time_at(), None)] * 9000,
        schemas.CURATED_SCHEMA,
    )
    table.append(large_df.withColumn("precipitation_mm", F.lit(0.5)))
    external_df = make_df(
        spark.newSession(),
        [make_curated_row("other", time_at(), time_at(2), 2.0)],
        schemas.CURATED_SCHEMA,
    )
    external_df.write.parquet(table.path, "append", table.partition_by)
    (partition_dir,) = local_path(table.path).glob("*=other/*/*/*")
    (partition_dir / "empty.parquet").touch()
    for hidden_file in ("_notes", ".notes", "part._COPYING_"):
        (partition_dir / hidden_file).write_text("made up, and no Parquet")
    table.recover_partitions()

    assert table.scan().schema == table.read().schema
    for columns in (list(table.columns), [LOCATION], ["precipitation_mm"]):
        assert values(table.scan(columns), *columns) == values(table.read(), *columns)


def test_scan_near_prunes_unrelated_partitions(spark, store):
    table = store.curated
    lookup_rows = [
        make_curated_row("a", captured_at, time_at(), 1.0)
        for captured_at in (time_at(), None)
    ]
    other_rows = [
        make_curated_row("a", time_at(-1), time_at(), 2.0),
        make_curated_row("b", time_at(), time_at(), 3.0),
    ]
    table.append(make_df(spark, lookup_rows + other_rows, schemas.CURATED_SCHEMA))
    # Deliberately corrupt this file so that reading it would fail.
    (path,) = local_path(table.path).glob("*=b/*/*/*/*.parquet")
    path.write_bytes(b"damaged")
    with Scratch(spark, "test") as scratch:
        for rows in (lookup_rows, []):
            result_df = table.scan_near(
                make_df(spark, rows, schemas.CURATED_SCHEMA),
                [CAPTURE_TIME, VALID_TIME],
                scratch,
            )
            assert values(result_df, CELSIUS) == [1.0] * len(rows)


def test_raw_read_stays_parallel_after_distinct_on_keys(spark, store):
    objects = [make_raw_object(str(i), time_at(), "{}") for i in range(40)]
    objects = make_df(spark, objects, schemas.RAW_OBJECTS_SCHEMA)
    store.raw.write(objects)
    with Scratch(spark, "test") as scratch:
        keys_df = scratch.stage(objects).select("object_key").distinct()
        tasks_df = scratch.stage(
            store.raw.read(keys_df).select(F.spark_partition_id().alias("task"))
        )
        assert len(set(values(tasks_df, "task"))) > 4


def test_slow_statement_does_not_block_registering_other_partitions(spark, store):
    table = store.daily_table("days", {"value": "int", "n": "int"}, "n")
    last_batch_reached, num_partitions = Event(), 4500
    for i in range(num_partitions):
        (local_path(table.path) / f"n={i}").mkdir(parents=True)
    original_clause = PartitionLayout._partition_clause
    call_counter = iter(range(1, num_partitions + 1))

    def block_first_call_until_last_batch(*args) -> str:
        call_number = next(call_counter)
        if call_number == num_partitions - 499:
            last_batch_reached.set()
        assert call_number > 1 or last_batch_reached.wait(60)
        return original_clause(*args)

    with patch.object(
        PartitionLayout, "_partition_clause", block_first_call_until_last_batch
    ):
        table.read()
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == num_partitions


def test_skipped_backlog_payloads_are_not_shuffled(spark, many_small_tasks, capsys):
    columns = [
        "id AS row_id",
        f"string(id) AS {LOCATION}",
        "timestamp(0) AS captured_at",
    ]
    with Scratch(spark, "test") as scratch:
        documents_df = scratch.stage(
            spark.range(900).selectExpr(*columns, "string(id) AS payload")
        )
        objects_df = build_archive_objects(
            documents_df, scratch.stage(documents_df.filter("row_id = 7"))
        )
        assert [row.payload for row in objects_df.collect()] == ["7"]
        objects_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert max(map(int, shuffle_row_counts)) < 100


def test_concurrent_map_uses_threads_only_for_blocking_calls():
    def probe_thread(call_id: int, delay_seconds: float) -> tuple[int, bool]:
        time.sleep(delay_seconds)
        return call_id, get_ident() == caller_thread_id

    caller_thread_id = get_ident()
    assert concurrent_map(probe_thread, [1, 2], [0, 0]) == [(1, True), (2, True)]
    assert concurrent_map(probe_thread, [1, 2, 3], [0.1] * 3) == [
        (1, True),
        (2, False),
        (3, False),
    ]
