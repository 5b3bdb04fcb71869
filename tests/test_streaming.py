"""Tests for streaming queries across restarts and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from barograph import schemas
from barograph.streaming import deduplication, forecasts, log_match, monitors
from tests.builders import (
    time_at,
    make_curated_row,
    file_name,
    make_df,
    make_log_entry,
    make_raw_object,
    make_response,
    values,
)
from tests.stops import local_path, stopping


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to their table's input directory and returns a stream over it."""

    def append_rows(schema: schemas.ColumnTypes, *rows: dict):
        input_dir = str(tmp_path / f"inbox-{next(iter(schema))}")
        make_df(spark, rows, schema).coalesce(1).write.parquet(input_dir, mode="append")
        return spark.readStream.schema(schemas.to_ddl(schema)).parquet(input_dir)

    return append_rows


def crash_and_restart_stream(start_query, patch_target: object, step: str) -> None:
    expect_failure = pytest.raises(StreamingQueryException, match="Stop")
    with stopping(patch_target, step, afterwards=True), expect_failure:
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_deduplication_state_survives_restarts_and_expires(store, arrive):
    def prepare_query(*hours: int):
        stream = arrive(
            schemas.RESPONSES_SCHEMA,
            *[make_response(hour, "a", time_at(hour), "{}") for hour in hours],
        )
        return partial(deduplication.start_deduplication, store, stream)

    prepare_query(0, 20)().awaitTermination()
    crash_and_restart_stream(
        prepare_query(24, 25, 40, 50), deduplication.PartitionedTable, "append"
    )
    prepare_query(-100, -5)().awaitTermination()
    assert values(deduplication.read_accepted_responses(store), "response_id") == [
        -100,
        0,
        25,
        50,
    ]

    # Corrupt the previously accepted responses so that the test fails if any of them are read.
    for path in local_path(store.root).glob("accepted_responses/*/*.parquet"):
        path.write_bytes(b"damaged")
    prepare_query(200)().awaitTermination()


def test_replayed_batch_does_not_duplicate_alerts(store, arrive):
    def prepare_query(*readings: tuple):
        rows = [
            make_curated_row("a", time_at(hour), time_at(30), value)
            for hour, value in readings
        ]
        return partial(
            forecasts.start_revision_alerts,
            store,
            arrive(schemas.CURATED_SCHEMA, *rows),
        )

    prepare_query((0, 0.1))().awaitTermination()
    crash_and_restart_stream(
        prepare_query((1, 3.1), (2, 5.0), (3, 1.0)), forecasts, "upsert_latest"
    )
    assert values(forecasts.get_alerts_table(store).read(), "change_celsius") == [
        -4.0,
        3.0,
    ]


def test_late_and_duplicate_responses_are_counted_once_across_midnight(store, arrive):
    before_midnight = make_response(
        1, "a", time_at(), None, requested_at=time_at(minutes=-10)
    )
    after_midnight = make_response(
        2, "a", time_at(), "{}", requested_at=time_at(minutes=20)
    )
    for rows in (
        [after_midnight, make_response(3, "a", time_at(500), "{}")],
        [before_midnight, after_midnight],
    ):
        monitors.start_error_watch(
            store, arrive(schemas.RESPONSES_SCHEMA, *rows)
        ).awaitTermination()

    table = monitors.get_error_windows_table(store)
    windows = values(table.read(), "window_start", "calls", "failures")
    expected_counts = [(1, 1), (1, 1), (2, 1), (2, 1), (1, 0), (1, 0)]
    assert windows[:6] == [
        (time_at(minutes=15 * i - 60), *counts)
        for i, counts in enumerate(expected_counts)
    ]
    assert len(windows) == 10


def test_object_matches_log_entry_regardless_of_arrival_delay(store, arrive):
    def run_log_match(objects: list[tuple], entries: list[tuple]) -> list[tuple]:
        object_rows = [
            make_raw_object(name, time_at(), "", stored_at=ts) for name, ts in objects
        ]
        log_rows = [
            make_log_entry(ord(name), file_name(name, time_at()), "0", ts)
            for name, ts in entries
        ]
        streams = arrive(schemas.RAW_OBJECTS_SCHEMA, *object_rows), arrive(
            schemas.LOG_SCHEMA, *log_rows
        )
        log_match.start_log_match(store, *streams).awaitTermination()
        return values(
            log_match.get_matches_table(store).read(), "stored_at", "is_matched"
        )

    ts_a = time_at(minutes=-5)
    ts_b = time_at(1)
    ts_c = time_at(2)
    ts_d = time_at(100)
    assert (
        run_log_match(
            [("a", ts_a), ("b", ts_b), ("d", ts_d)], [("c", ts_c), ("x", time_at(500))]
        )
        == []
    )
    late_entries = [("a", time_at(minutes=5)), ("b", time_at(1, seconds=601))]
    assert run_log_match([("c", ts_c)], late_entries) == [(ts_a, True), (ts_c, True)]
    log_match.finalize_log_match(store)
    assert run_log_match([], [("d", ts_d)]) == [
        (ts_a, True),
        (ts_b, False),
        (ts_c, True),
        (ts_d, True),
    ]
