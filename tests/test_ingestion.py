"""Tests for hourly ingestion, the HTTP provider, the ingestion log and the config table."""

import hashlib
import json
import time
from datetime import timedelta
from urllib.parse import parse_qsl, urlsplit

import pytest

from barograph import schemas
from barograph.functions.utc import timestamp_literal
from barograph.operators.requests import fetch, plan_requests
from barograph.plans.ingestion.archive import archive_distinct_payloads
from barograph.plans.ingestion.fetching import (
    get_failures_table,
    record_failures,
    build_run_requests,
)
from barograph.plans.locations.commits import commit_batches
from barograph.plans.locations.config import insert_batches, merge_submissions
from barograph.sources import tables
from barograph.sources.partitioned import PartitionedTable
from barograph.sources.providers import HttpProvider, RecordedProvider
from tests.builders import (
    time_at,
    make_document,
    make_df,
    make_location,
    collect_dicts,
    make_response,
    make_submission,
    values,
)
from tests.stops import Stop, stopping, read_stored_files


def append_config_rows(store, *names: str) -> None:
    rows = [
        make_location(location_id, name) for location_id, name in enumerate(names, 1)
    ]
    store.config.append(make_df(store.spark, rows, schemas.CONFIG_SCHEMA))


def recorded(spark, *responses: dict) -> RecordedProvider:
    return RecordedProvider(make_df(spark, responses, schemas.RESPONSES_SCHEMA))


def test_archiving_is_idempotent(spark, store):
    rows = [
        make_response(n, name, time_at(), make_document([n]))
        for n, name in enumerate(["a", "東" * 23])
    ]
    responses_df = make_df(spark, rows * 2, schemas.RESPONSES_SCHEMA)
    snapshots = []
    for _ in range(2):
        archive_distinct_payloads(store.raw, responses_df)
        snapshots.append(read_stored_files(store.root))
    assert snapshots[0] == snapshots[1] and store.raw.scan().count() == 2


def test_each_run_requests_all_locations_and_records_failures_once(spark, store):
    append_config_rows(store, *"abcde")
    runs_df = make_df(
        spark,
        [make_response(n, "x", time_at(n % 3), None) for n in range(6)],
        schemas.RESPONSES_SCHEMA,
    )
    fetch_result = fetch(
        build_run_requests(store.config.read(), runs_df), recorded(spark)
    )
    for _ in range(2):
        record_failures(store, fetch_result)
    assert values(
        get_failures_table(store).read(), "run_at", "location_name", "attempt"
    ) == [
        (time_at(hour), name, attempt)
        for hour in range(3)
        for name in "abcde"
        for attempt in (1, 2)
    ]


def test_http_provider_limits_concurrency_sets_timeout_and_retries_once(
    spark, tmp_path
):
    def fake_transport(url: str, timeout: float) -> tuple[int, bytes]:
        query_params = dict(parse_qsl(urlsplit(url).query))
        name = query_params["location_name"]
        attempt = 1 + len(list(tmp_path.glob(f"{name}-*")))
        started_at = time.time()
        time.sleep(0.05)
        call = query_params | {
            "timeout": timeout,
            "started": started_at,
            "ended": time.time(),
        }
        (tmp_path / f"{name}-{attempt}").write_text(json.dumps(call))
        if name == "dead":
            raise TimeoutError("timed out")
        return (429, b"") if (name, attempt) == ("flaky", 1) else (200, b"{}")

    names = ["dead", "flaky", *[f"fine & dandy {i}" for i in range(8)]]
    config_rows = [
        make_location(n, name, -1.5, 2, pressure_msl=False)
        for n, name in enumerate(names)
    ]
    requests_df = plan_requests(make_df(spark, config_rows, schemas.CONFIG_SCHEMA))
    provider = HttpProvider(
        "https://provider.invalid/forecast", concurrency=2, transport=fake_transport
    )

    fetch_result = fetch(
        requests_df.withColumn("run_at", timestamp_literal(time_at())), provider
    )

    assert values(
        fetch_result.outcomes(), "location_name", "outcome", "attempts", "error_text"
    ) == [
        ("dead", "failed", 2, "TimeoutError: timed out"),
        *[(name, "ok", 1, None) for name in names[2:]],
        ("flaky", "ok", 2, None),
    ]
    assert fetch_result.answers().count() == len(names) - 1
    calls = {path.name: json.loads(path.read_text()) for path in tmp_path.iterdir()}
    assert len(calls) == len(names) + 2
    assert calls["flaky-2"]["started"] - calls["flaky-1"]["ended"] >= 1
    for call in calls.values():
        assert (
            sum(c["started"] <= call["started"] < c["ended"] for c in calls.values())
            <= 2
        )
    assert (
        calls["dead-1"].items()
        >= {
            "latitude": "-1.500000",
            "hourly": ",".join(schemas.VARIABLES[:-1]),
            "timezone": "GMT",
            "forecast_days": "16",
            "timeout": 60,
        }.items()
    )


def test_batch_with_invalid_row_is_rejected_with_reason(spark, store):
    rows = [
        make_submission(1, "a", 1),
        make_submission(2, "b", 2),
        make_submission(3, "c", 2, latitude="1e3"),
    ]
    submissions_df = make_df(spark, rows, schemas.SUBMISSIONS_SCHEMA)
    rejections_table = store.table("refusals")

    reasons_df = insert_batches(store.config, submissions_df, rejections_table)
    assert values(reasons_df, "batch_id", "column_name", "rule") == [
        (2, "latitude", "overflow")
    ]

    insert_batches(store.config, submissions_df, rejections_table)
    assert values(store.config.read(), "id", "location_name") == [(1, "a")]


def test_batches_commit_atomically_and_in_order_despite_crashes(spark, store):
    append_config_rows(store, "old")
    batches = ["ab", "bc", "cd", "de", ("old", "f"), "ff", ("f", None)]
    name_batch_pairs = [
        (name, batch_id) for batch_id, names in enumerate(batches) for name in names
    ]
    rows = [make_submission(i, *pair) for i, pair in enumerate(name_batch_pairs)]
    submissions_df = make_df(spark, rows, schemas.SUBMISSIONS_SCHEMA)
    crash_points = [
        (tables, "through_parquet", ""),
        (tables.ParquetTable, "append", "abcd"),
    ]
    for target, attribute, names in crash_points:
        with stopping(target, attribute, afterwards=True), pytest.raises(Stop):
            commit_batches(store, submissions_df)
        assert values(store.config.read(), "location_name") == [*names, "old"]

    report = values(
        commit_batches(store, submissions_df), "batch_id", "outcome", "table_rows"
    )
    expected_outcomes = [
        "committed",
        "taken",
        "committed",
        "taken",
        "taken",
        "repeated",
        "invalid",
    ]
    assert report == list(zip(range(7), expected_outcomes, [3, 3, 5, 5, 5, 5, 5]))
    assert values(store.config.read(), "id") == [1, 2, 3, 4, 5]


def test_merge_submissions_is_idempotent(spark, store):
    append_config_rows(store, "changed", "late")
    rows = [
        make_submission(1, "changed"),
        make_submission(2, "late", submitted_at=time_at() - timedelta(days=90)),
        make_submission(3, "new"),
        make_submission(4, "new", longitude="east"),
    ]
    submissions_df = make_df(spark, rows, schemas.SUBMISSIONS_SCHEMA)
    quarantine_table = store.table("quarantine")

    actions_df = merge_submissions(store.config, submissions_df, quarantine_table)
    assert values(actions_df, "id", "action") == [(1, "updated"), (3, "inserted")]
    (quarantined_row,) = collect_dicts(quarantine_table.read())
    assert quarantined_row["faults"] == [
        {"column_name": "longitude", "rule": "not_number"}
    ]

    snapshot = read_stored_files(store.config.path)
    assert merge_submissions(store.config, submissions_df, quarantine_table).isEmpty()
    assert read_stored_files(store.config.path) == snapshot
