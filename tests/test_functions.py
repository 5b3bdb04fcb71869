"""Tests for column expressions against Python's standard library and hand-computed values."""

import hashlib
import json
import os
import subprocess
import sys
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from barograph.functions import documents, keys, numbers, utc
from barograph.functions.digest import canonicalise, digest_of, parse_json_object
from barograph.operators.flatten import parse_objects
from barograph.schemas import RAW_OBJECTS_SCHEMA
from tests.awkward_data import MALFORMED_PAYLOADS, LOCATION_NAMES, EDGE_CASE_DOCUMENTS
from tests.builders import time_at, make_df, object_key, collect_dicts

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=10,
)
json_objects = st.dictionaries(st.text(), json_values, max_size=4)


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [{"text": text} for text in texts], {"text": "string"})
    return {
        row["text"]: row["out"]
        for row in collect_dicts(df.withColumn("out", column_fn("text")))
    }


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(min_size=1), min_size=40, max_size=60),
    st.integers(-(10**6), 10**6),
)
def test_location_and_time_round_trip_through_object_keys_and_file_names(
    spark, names, minutes
):
    captured_at = time_at(minutes=minutes)
    rows = [
        {"name": name, "time": captured_at}
        for name in [*names, *LOCATION_NAMES, "~*", "�"]
    ]
    key = keys.build_object_key("name", "time")
    file_name = keys.build_file_name("name", "time")
    encoded_df = make_df(
        spark, rows, {"name": "string", "time": "timestamp"}
    ).withColumns({"key": key, "file_name": file_name})
    parsed_df = encoded_df.select(
        "name",
        "key",
        keys.file_name_to_object_key("file_name").alias("key_again"),
        keys.parse_key_location("key").alias("key_name"),
        keys.parse_file_name_location("file_name").alias("file_name"),
        keys.parse_key_capture_time("key").alias("key_time"),
        keys.parse_file_name_capture_time("file_name").alias("file_time"),
    )
    for row in collect_dicts(parsed_df):
        assert row["key"] == row["key_again"] == object_key(row["name"], captured_at)
        assert row["key_name"] == row["file_name"] == row["name"]
        assert row["key_time"] == row["file_time"] == captured_at


def test_unescape_name_leaves_invalid_escapes_unchanged(spark):
    expected = {text: text for text in ["5%", "%zz", "%+1", "%FF", "%C3", "a+b"]}
    expected |= {"%2520": "%20", "%c3%a9": "é", "%EF%BF%BD": "�"}
    assert apply_to_texts(spark, keys.unescape_name, expected) == expected


def test_is_json_object_matches_python_parser(spark):
    # The malformed payloads are synthetic.
    texts = [
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_DOCUMENTS,
        None,
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
        "{},{}",
    ]
    texts += [
        '{"a":1,"a":2}',
        '{"a":"\\x"}',
        "﻿{}",
        '{},{"seal":"0"}]',
        "1",
        '"{}"',
        "{}\x00",
    ]
    expected = {text: parse_json_object(text) is not None for text in texts}
    assert apply_to_texts(spark, documents.is_json_object, texts) == expected
    assert sum(expected.values()) == len(set(EDGE_CASE_DOCUMENTS)) + 1


def test_digest_is_sha256_of_canonical_json(spark):
    body = '{"z": [1.50, 1, 1.0, null], "generationtime_ms": 3, "a": {"generationtime_ms": "°"}}'
    canonical = b'{"a":{"generationtime_ms":"\\u00b0"},"z":[1.5,1,1.0,null]}'
    expected = {body: hashlib.sha256(canonical).hexdigest(), "[]": None, None: None}
    assert apply_to_texts(spark, digest_of, expected) == expected


@settings(derandomize=True, database=None)
@given(json_objects, st.floats(0, 9))
def test_canonicalise_ignores_formatting_key_order_and_generation_time(
    content, generation_time
):
    reordered = dict(reversed(content.items())) | {"generationtime_ms": generation_time}
    canonical = canonicalise(json.dumps(content))
    assert (
        canonicalise(json.dumps(reordered, indent=2, ensure_ascii=False)) == canonical
    )
    assert canonicalise(canonical) == canonical
    assert canonical.isascii() and "\n" not in canonical


def test_canonicalise_emits_valid_json_on_float_overflow():
    assert canonicalise('{"a":[-2e400,"Infinity"]}') == '{"a":[-1e999,"Infinity"]}'


def test_pickled_executor_helpers_run_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('{ }'))"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(canonicalise),
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
    )
    assert stdout.strip() == b"{}"


def test_parse_valid_time(spark):
    expected = {
        "2025-01-01T05:00": time_at(5),
        "2025-01-01 05:00:30": time_at(5, seconds=30),
        "2025-01-01T05:00:00Z": time_at(5),
        "2025-01-01T05:00:00-02:30": time_at(7.5),
        "2025-03-09T02:00": datetime(2025, 3, 9, 2, tzinfo=timezone.utc),
    }
    invalid_times = [
        "2025-02-29T00:00",
        "2025-1-1T00:00",
        " 2025-01-01T05:00",
        "2025-01-01T05:00\n",
    ]
    expected |= dict.fromkeys([*invalid_times, "now", "", "2025-01-01T23:59:60", None])
    assert apply_to_texts(spark, utc.parse_valid_time, expected) == expected


def test_parse_coordinate(spark):
    expected = {
        " +1.5 ": Decimal("1.5"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049999999999999999999": Decimal(0),
        "999.9999994": Decimal("999.999999"),
        "1.555e+02": Decimal("155.5"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
    }
    expected |= dict.fromkeys(
        ["-999.9999995", "1e999999999", "", "1f", "Infinity", "١", None]
    )
    assert apply_to_texts(spark, numbers.parse_coordinate, expected) == expected


def test_parser_and_digest_both_use_last_value_of_duplicate_json_key(spark):
    valid_hourly = '{"time":["2025-01-01T00:00"],"temperature_2m":[1.5]}'
    hourly_values = [
        valid_hourly,
        "5",
        "null",
        "{}",
        '"{}"',
        '{"temperature_2m":["x"]}',
    ]
    hourly_values += [
        '{"temperature_2m":7,' + valid_hourly[1:],
        valid_hourly[:-1] + ',"temperature_2m":7}',
    ]
    texts = [
        f'{{"hourly":{first},"hourly":{last}}}'
        for first in hourly_values
        for last in hourly_values
    ]

    def parse_payloads(payloads: list[str]) -> list[dict]:
        parsed_df = parse_objects(
            make_df(spark, [{"payload": p} for p in payloads], RAW_OBJECTS_SCHEMA)
        )
        return collect_dicts(
            parsed_df.selectExpr("is_readable", "if(is_readable, temperature_2m, NULL)")
        )

    assert list(zip(texts, parse_payloads(texts))) == list(
        zip(texts, parse_payloads(list(map(canonicalise, texts))))
    )
