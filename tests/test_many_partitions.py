"""Tests for per-partition overhead, which dominates runtime when partitioning by location and day."""

from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from barograph import schemas
from barograph.schemas import CELSIUS
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.store import ForecastStore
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


def curated(spark, *readings: tuple) -> DataFrame:
    rows = [
        make_curated_row(name, time_at(), time_at(hour), celsius)
        for name, hour, celsius in readings
    ]
    return make_df(spark, rows, schemas.CURATED_SCHEMA)


def make_raw_objects_df(spark, **payloads: str) -> DataFrame:
    rows = [
        make_raw_object(name, time_at(), payload) for name, payload in payloads.items()
    ]
    return make_df(spark, rows, schemas.RAW_OBJECTS_SCHEMA)


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `counter` each time a row is evaluated."""
    count_udf = F.udf(lambda _: counter.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_udf(CELSIUS))


def spy_on(cls: type, method_name: str):
    return patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


def test_filter_pushdown_on_file_statistics_keeps_nan_rows(spark, store):
    store.curated.append(curated(spark, ("a", 0, 1.0), ("a", 1, float("nan"))))
    assert values(store.curated.read().filter(f"{CELSIUS} > 5"), "valid_hour") == [1]


def test_append_evaluates_input_once(spark, store):
    counter = spark.sparkContext.accumulator(0)
    store.curated.append(
        with_row_counter(curated(spark, ("a", 0, 1.0), ("b", 30, 2.0)), counter)
    )
    assert counter.value == 2 and values(spark.table(store.table_name), CELSIUS) == [
        1.0,
        2.0,
    ]


def test_new_session_lists_many_partitions_in_few_tasks(spark, store):
    session = spark.newSession()
    sc = spark.sparkContext
    table = ForecastStore(session, store.root, store.table_name).curated
    num_partitions = 50 + 4 * sc.defaultParallelism
    store.curated.append(
        curated(spark, *[("a", 24 * day, 1.0) for day in range(num_partitions)])
    )
    sc.setLocalProperty("spark.jobGroup.id", table.name)
    try:
        assert len(table.read().collect()) == num_partitions
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(table.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages) < num_partitions


def test_new_session_scans_many_small_files_in_few_tasks(spark, store):
    parallelism = spark.sparkContext.defaultParallelism
    store.curated.append(
        curated(spark, *[("a", 24 * day, 1.0) for day in range(70 * parallelism)])
    )
    table = ForecastStore(spark.newSession(), store.root, store.table_name).curated
    assert table.read().rdd.getNumPartitions() < 2 * parallelism


@pytest.fixture
def responses(spark, store) -> DataFrame:
    """Configure one location and return a single response for it."""
    store.config.append(make_df(spark, [make_location(1, "a")], schemas.CONFIG_SCHEMA))
    return make_df(
        spark,
        [make_response(1, "a", time_at(), make_document([1.0]))],
        schemas.RESPONSES_SCHEMA,
    )


def assert_loads_without_hadoop_outputs(
    store: ForecastStore, job: Callable[[], object]
) -> None:
    with spy_on(DataFrameWriter, "parquet") as parquet_spy:
        job()
    assert store.curated.path not in [
        call.args[1] for call in parquet_spy.call_args_list
    ]
    assert values(store.spark.table(store.table_name), CELSIUS) == [1.0]


def fail_reads_after_partition_selection():
    """Patch `read_partitions` to corrupt the table's files first, so reopening any of them fails."""
    original_read_partitions = PartitionedTable.read_partitions

    def corrupt_then_read(table: PartitionedTable, *args) -> DataFrame:
        for path in local_path(table.path).rglob("*.parquet"):
            path.write_bytes(b"damaged")
        return original_read_partitions(table, *args)

    return patch.object(PartitionedTable, "read_partitions", corrupt_then_read)
