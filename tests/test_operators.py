"""Tests for skew-handling operators against brute-force results on the same input."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from barograph import schemas
from barograph.operators import bloom
from barograph.operators.captures import deduplicate_captures
from barograph.operators.components import assign_connected_components
from barograph.operators.joins import salted_join
from barograph.operators.quantiles import exact_percentiles
from tests.builders import time_at, make_df, make_log_entry, values

CAPTURE_SCHEMA = {
    "run_at": "timestamp",
    "captured_at": "timestamp",
    "file_name": "string",
    "file_digest": "string",
}


def make_skewed_df(spark):
    return spark.range(3000).selectExpr(
        "id", "nullif(if(id < 1000, 0, id % 50), 7) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_skewed_df(spark)
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    joined_df = salted_join(
        left_df, right_df, ["key"], how, spread_by=["id"], rows_per_salt=30
    )
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_small_tasks):
    right_df = spark.range(50).toDF("key")
    joined_df = salted_join(
        make_skewed_df(spark), right_df, ["key"], spread_by=["id"], rows_per_salt=50
    )
    partition_counts_df = (
        joined_df.filter("key = 0").groupBy(F.spark_partition_id()).count()
    )
    assert max(values(partition_counts_df, "count")) < 400


def test_salted_join_scales_replication_with_key_frequency(spark, many_small_tasks):
    left_df = spark.range(3150).selectExpr("id", "if(id < 150, 1L, 0L) AS key")
    right_df = spark.range(2).toDF("key")
    joined_df = salted_join(
        left_df, right_df, ["key"], spread_by=["id"], rows_per_salt=100
    )
    partitions_per_key = Counter(
        values(joined_df.select("key", F.spark_partition_id()).distinct(), "key")
    )
    assert partitions_per_key[1] <= 2 < partitions_per_key[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_bloom_filter_join_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, how, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    large_df = make_skewed_df(spark)
    small_df = spark.range(600).selectExpr("id % 300 * 5 AS key", "id AS value")
    joined_df = bloom.bloom_filter_join(large_df, F.col("key"), small_df, how)
    expected_df = large_df.join(small_df, "key", how).select(joined_df.columns)
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    key = F.xxhash64("id")
    bloom_filter = bloom.BloomFilter.of(spark.range(5000), key)
    assert (
        5000
        <= spark.range(100_000).filter(bloom_filter.may_contain(key)).count()
        < 7000
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: rng.choices(range(-9000, 9000, 50), k=size) for size in (1, 20, 333)
    }
    rows = [
        {"key": key, "value": v}
        for key, group in groups.items()
        for v in [*group, None]
    ]
    df = make_df(spark, rows, {"key": "int", "value": "int"})
    result_df = exact_percentiles(df, ["key"], "value", {"median": 50, "high": 95})
    assert values(result_df, "key", "median", "high") == [
        (
            size,
            *[
                sorted(group)[math.ceil(size * percent / 100) - 1]
                for percent in (50, 95)
            ],
        )
        for size, group in groups.items()
    ]


def generate_long_series(rng: random.Random) -> list[dict]:
    """Generate an hourly series with runs and gaps ranging from one hour to several blocks."""
    rows, hour = [], 0
    for _ in range(40):
        value = rng.randrange(2)
        for _ in range(rng.choice([1, 1, 2, 5, 30, 900])):
            rows.append({"time": time_at(hour), "value": value, "size": rng.random()})
            hour += 1
        hour += rng.choice([0, 0, 0, 1, 1000])
    return rows


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, edges_per_task):
    nodes = random.Random(4).sample(range(1000), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    isolated = nodes[400:]
    pairs = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        (isolated[0], isolated[0]),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in pairs * 2], {"a": "bigint", "b": "bigint"}
    )
    nodes_df = make_df(spark, [{"node": node} for node in nodes], {"node": "bigint"})

    result_df = assign_connected_components(
        nodes_df, "node", edges_df, ["node"], edges_per_task
    )
    components = [chain, star, *[[node] for node in isolated]]
    assert values(result_df, "node", "component") == sorted(
        (n, min(c)) for c in components for n in c
    )


def make_capture_row(hour: float, file_name: str, digest: str) -> dict:
    return {
        "run_at": time_at(hour),
        "captured_at": time_at(hour),
        "file_name": file_name,
        "file_digest": digest,
    }


def test_rejected_duplicate_does_not_extend_deduplication_window(spark):
    captures = [
        make_capture_row(hour, f"{hour}", "same") for hour in (0, 20, 24, 25, 40, 50)
    ]
    accepted_df = deduplicate_captures(
        make_df(spark, captures, CAPTURE_SCHEMA), make_df(spark, [], schemas.LOG_SCHEMA)
    )
    assert values(accepted_df, "run_at") == [time_at(0), time_at(25), time_at(50)]


@pytest.mark.parametrize(("names", "runs_per_pass"), [(10**9, 3), (25, 1000)])
def test_batched_deduplication_matches_sequential_processing(
    spark, names, runs_per_pass
):
    rng = random.Random(5)
    captures = [
        make_capture_row(hour, f"{name}", rng.choice("abcdefgh"))
        for hour in (0, 10, 24, 25, 49, 50, 75)
        for name in rng.sample(range(names), 6)
    ]
    initial_log = [
        make_log_entry(1, captures[0]["file_name"], "a", time_at(-24)),
        make_log_entry(2, "x", "b", time_at(25)),
    ]

    log, expected = list(initial_log), []
    for run_at, run_captures in groupby(captures, lambda row: row["run_at"]):
        for row in sorted(run_captures, key=lambda row: row["file_name"]):
            recent_entries = [
                e for e in log if e["meta_created_at"] >= run_at - timedelta(hours=24)
            ]
            is_logged = row["file_name"] in [entry["file_name"] for entry in log]
            if not is_logged and row["file_digest"] not in [
                e["file_digest"] for e in recent_entries
            ]:
                log.append(
                    make_log_entry(0, row["file_name"], row["file_digest"], run_at)
                )
                expected.append((run_at, row["file_name"]))

    accepted_df = deduplicate_captures(
        make_df(spark, captures, CAPTURE_SCHEMA),
        make_df(spark, initial_log, schemas.LOG_SCHEMA),
        runs_per_pass=runs_per_pass,
    )
    assert values(accepted_df, "run_at", "file_name") == expected
