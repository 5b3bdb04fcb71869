"""Tests for tables and the raw zone: partition pruning, idempotent writes, and crash recovery."""

import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader, DataFrameWriter

from barograph import schemas
from barograph.session import Scratch, checkpoint, new_temp_path, qualify_path, stage
from barograph.sources.dataset import read_table
from barograph.sources.files import Folder
from barograph.sources.layout import PartitionLayout
from barograph.sources.logs import JdbcLog
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.raw_zone import RawZone
from barograph.sources.store import ForecastStore
from barograph.sources.tables import JdbcTable
from tests.awkward_data import LOCATION_NAMES
from tests.builders import (
    time_at,
    make_curated_row,
    file_name,
    make_df,
    make_log_entry,
    make_raw_object,
    values,
)
from tests.stops import Stop, local_path, reopen_store, stopping, read_stored_files

CELSIUS = schemas.CELSIUS
LONG_NAMES = ["z" * 300, "/" * 90, "東" * 1000, "~" + "0" * 64]


def curated(spark, *rows: tuple):
    curated_rows = [
        make_curated_row(name, time_at(), hour and time_at(hour), value)
        for name, hour, value in rows
    ]
    return make_df(spark, curated_rows, schemas.CURATED_SCHEMA)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_temp_path(spark, "x").startswith(checkpoint_dir)


def test_scratch_tables_are_deleted_on_exit_and_session_config_is_unchanged(
    spark, awkward_data
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with Scratch(session, "test") as scratch:
        scratch_df = scratch.stage(
            read_table(session, awkward_data, "ingestion_config")
        )
        retained_df = stage(scratch_df, "test")
    ForecastStore.scratch(session)
    assert (
        not local_path(scratch_df.inputFiles()[0]).exists()
        and not retained_df.isEmpty()
    )
    assert session.conf.getAll == original_conf


def test_long_names_round_trip_through_files_and_partitions(spark, store):
    objects = [make_raw_object(name, time_at(), name) for name in LONG_NAMES]
    store.raw.write(make_df(spark, objects, schemas.RAW_OBJECTS_SCHEMA))
    expected = sorted((row["object_key"], row["payload"]) for row in objects)
    assert values(store.raw.scan(prefix=""), "object_key", "payload") == expected

    old_df, new_df = [
        curated(spark, *[(name, 1, value) for name in LONG_NAMES])
        for value in (1.0, 2.0)
    ]
    store.curated.write_folders(old_df)
    store.curated.replace_partitions(new_df, new_df)
    for table in (store.curated, reopen_store(store).curated):
        table.append_missing(new_df, [schemas.LOCATION, schemas.VALID_TIME])
        stored_rows = values(table.read(), "location_name", CELSIUS)
        assert stored_rows == [(name, 2.0) for name in sorted(LONG_NAMES)]


def test_objects_are_stored_at_their_exact_keys(spark, store):
    objects = [
        make_raw_object(name, time_at(), f"text of {name}") for name in LOCATION_NAMES
    ]
    objects.append(make_raw_object("empty", time_at(), ""))
    for version in ([row | {"payload": "old " * 9} for row in objects], objects):
        store.raw.write(make_df(spark, version, schemas.RAW_OBJECTS_SCHEMA))

    expected = {row["object_key"]: row["payload"] for row in objects}
    assert {
        key: content.decode() for key, content in read_stored_files(store.root).items()
    } == expected
    assert dict(values(store.raw.scan(), "object_key", "payload")) == expected


def test_key_listing_is_not_auto_broadcast(spark, store, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    raw_zone = RawZone(session, store.root)
    raw_zone.write(
        make_df(
            session,
            [make_raw_object(name, time_at(), "") for name in LOCATION_NAMES],
            schemas.RAW_OBJECTS_SCHEMA,
        )
    )
    large_df = session.range(10**9).selectExpr("string(id) AS object_key")
    large_df.join(raw_zone.keys(), "object_key").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_raw_zone_rejects_path_traversal(spark, store):
    outside_path = local_path(store.root).parent / "outside.json"
    outside_path.write_text("{}")
    local_path(store.root).mkdir()
    objects_df = make_df(
        spark,
        [{"object_key": "../outside.json", "payload": "x"}],
        schemas.RAW_OBJECTS_SCHEMA,
    )
    assert store.raw.read(objects_df.select("object_key")).isEmpty()
    with pytest.raises(PythonException, match="can't be stored"):
        store.raw.write(objects_df)
    assert outside_path.read_text() == "{}"


def test_interrupted_replace_preserves_existing_rows(spark, store):
    table = store.table("numbers", {"id": "bigint"})
    table.append(spark.range(2))
    with stopping(Folder, "write"), pytest.raises(Stop):
        table.replace(spark.range(5))
    assert values(table.read(), "id") == [0, 1]

    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert values(table.read(), "id") == [0, 10, 11]


def test_append_does_not_commit_leftover_files_from_killed_job(spark, store):
    table = store.curated
    table.append(curated(spark, ("a", 1, 1.0)))
    root = local_path(table.path)
    leftover_dir = (
        root
        / "_temporary"
        / "0"
        / "task_202501010000_0001_m_000000"
        / "location_name=a"
    )
    shutil.copytree(root / "location_name=a", leftover_dir)
    for path in leftover_dir.rglob("*.parquet"):
        path.rename(path.with_name("part-killed.parquet"))

    table.append(curated(spark, ("a", 2, 2.0)))
    assert values(table.read(), CELSIUS) == [1.0, 2.0]


def test_append_missing_does_not_duplicate_rows_in_unregistered_partitions(
    spark, store
):
    df = curated(spark, ("a", 1, 1.0), ("a", 30, 2.0), (None, None, 3.0))
    with stopping(PartitionLayout, "register"), pytest.raises(Stop):
        store.curated.append(df.filter(f"{CELSIUS} <> 2"))

    store.curated.append_missing(df, [schemas.SOURCE_FILE, schemas.VALID_TIME])
    assert values(store.curated.read(), CELSIUS) == [1.0, 2.0, 3.0]


def test_replaced_partitions_survive_appends_and_a_new_catalog(spark, store):
    table = store.curated
    names = [*LOCATION_NAMES, None]
    table.append(
        curated(spark, *[(name, 1, 1.0) for name in [*names, "kept", "emptied"]])
    )
    original_files = read_stored_files(table.path, "*.parquet")
    for value in (2.0, 3.0):
        affected_df = curated(
            spark, *[(name, 1, value) for name in [*names, "emptied"]]
        )
        table.replace_partitions(
            affected_df, affected_df.filter("location_name IS DISTINCT FROM 'emptied'")
        )
    table.write_folders(curated(spark, *[(name, 2, 4.0) for name in names]))

    expected = {
        ("kept", 1.0),
        *[(name, value) for name in names for value in (3.0, 4.0)],
    }
    parquet_df = spark.read.schema(schemas.to_ddl(schemas.CURATED_SCHEMA)).parquet(
        table.path
    )
    for df in (table.read(), reopen_store(store).curated.read(), parquet_df):
        rows = values(df, "location_name", CELSIUS)
        assert set(rows) == expected and len(rows) == len(expected)
    assert set(original_files.values()) <= set(
        read_stored_files(store.root, "*.parquet").values()
    )


def test_rows_stay_visible_when_partition_rewrite_fails_at_any_step(spark, store):
    table = store.curated
    table.append(curated(spark, ("a", 1, 1.0), ("b", 1, 2.0)))
    steps = ["_write", "_move_in", "register", "_move_out"]
    for day, step in enumerate(steps, 1):
        replacement_df = curated(spark, ("a", 1, 1.0), ("b", 24 * day, 2.0))
        patch_target = PartitionLayout if step == "register" else PartitionedTable
        with stopping(patch_target, step, afterwards=True), pytest.raises(Stop):
            table.replace_partitions(table.read().union(replacement_df), replacement_df)
        assert set(values(spark.table(table.name), CELSIUS)) == {1.0, 2.0}
        assert values(table.read_for_update(), CELSIUS) == [1.0, 2.0]


def test_append_lists_and_reads_only_affected_partitions(spark, store):
    table = store.curated
    other_partition_rows = [("b", 1, 9.0), ("a", 30, 9.0), ("a", 30 * 24 + 1, 9.0)]
    table.append(curated(spark, ("a", -1, 1.0), ("a", 1, 2.0), *other_partition_rows))
    # Corrupt the other partitions' files so that the test fails if they are read.
    for pattern in ("*=b/*/*/*", "*/*/*/*=2", "*/*/*=1/*=31"):
        (path,) = local_path(table.path).glob(f"{pattern}/*.parquet")
        path.write_bytes(b"damaged")
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    metrics.reset()

    batch_df = curated(spark, ("a", -1, 1.0), ("a", 2, 3.0))
    stored_df = table.append_missing(batch_df, [schemas.LOCATION, schemas.VALID_TIME])

    # One file in each of the two affected partitions, plus the stored list of those partitions.
    assert metrics.METRIC_FILES_DISCOVERED().getCount() == 3
    assert values(stored_df, CELSIUS) == [1.0, 2.0, 3.0]


def test_log_read_slice_prunes_irrelevant_date_partitions(spark, store):
    hours_by_id = {
        1: (-500, -500),
        2: (-400, -1),
        3: (0, -300),
        4: (-20, -20),
        5: (-100, -100),
    }
    for entry_id, (captured_hour, logged_hour) in hours_by_id.items():
        entry = make_log_entry(
            entry_id, file_name("a", time_at(captured_hour)), "0", time_at(logged_hour)
        )
        store.log.append(make_df(spark, [entry], schemas.LOG_SCHEMA))
    # Corrupt the file that should be pruned so that the test fails if it is read.
    (path,) = local_path(store.log.path).glob(f"*={time_at(-500):%Y-%m-%d}/*/*.parquet")
    path.write_bytes(b"damaged")
    imported_df = make_df(
        spark, [make_log_entry(0, "by hand", "0", time_at(-900))], schemas.LOG_SCHEMA
    )
    imported_df.write.parquet(store.log.path, mode="append")

    assert values(store.log.read_slice(time_at(-24), [20250101]), "id") == [
        0,
        2,
        3,
        4,
        5,
    ]


def test_unqualified_paths_resolve_against_default_file_system(spark):
    session = spark.newSession()
    assert qualify_path(session, "lake/") == f"file:{Path.cwd()}/lake"
    session.conf.set("fs.defaultFS", "hdfs://cluster")
    assert qualify_path(session, "/lake") == "hdfs://cluster/lake"
    assert qualify_path(session, "s3a://bucket/lake/") == "s3a://bucket/lake"


def test_temp_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(session, "x")


def test_rejects_table_name_registered_at_another_location(spark, store, tmp_path):
    assert store.curated.declare() and not store.curated.declare()
    with pytest.raises(ValueError, match="not as an external table at"):
        ForecastStore(spark, str(tmp_path / "other"), store.table_name).curated.read()


def test_jdbc_table_partitions_reads_by_id_and_omits_id_on_append(spark):
    table = JdbcTable(
        spark,
        "ingestion_log",
        schemas.LOG_SCHEMA,
        {"url": "jdbc:made-up"},
        connections=4,
    )
    log_df = make_df(
        spark, [make_log_entry(7, "a.json", "0", time_at())], schemas.LOG_SCHEMA
    )
    id_range_df = spark.sql("SELECT 7, 90")
    with patch.object(
        DataFrameReader, "load", side_effect=[id_range_df, log_df]
    ) as mock_load:
        assert values(table.read(), "id") == [7]
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 7,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert partition_options.items() <= mock_load.call_args.kwargs.items()

    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        table.append(log_df)
    assert mock_save.call_args.kwargs["mode"] == "append"
    assert mock_save.call_args.args[0]._df.columns == list(schemas.LOG_SCHEMA)[1:]


def test_jdbc_log_read_slice_pushes_down_predicates(spark):
    log = JdbcLog(spark, "ingestion_log", schemas.LOG_SCHEMA, {"url": "jdbc:made-up"})
    query_results = [spark.sql("SELECT 7, 90"), make_df(spark, [], schemas.LOG_SCHEMA)]
    with patch.object(DataFrameReader, "load", side_effect=query_results) as mock_load:
        log.read_slice(time_at(), [20250101])
    for sql_fragment in (
        "MAX(id)",
        ">= TIMESTAMP '2024-12-31 00:00:00'",
        "LIKE '%20250101____.json'",
    ):
        assert sql_fragment in mock_load.call_args.kwargs["dbtable"]
