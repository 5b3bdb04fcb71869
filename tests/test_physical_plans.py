"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from barograph.operators.flatten import parse_valid_documents, flatten_temperatures
from barograph.operators.readings import latest_readings
from barograph.plans.forecasts.current import daily_extreme_locations
from barograph.plans.forecasts.skill import persistence_skill
from barograph.plans.ingestion.archive import payload_digest
from barograph.plans.monitoring.provider import fetch_outage_streaks
from barograph.plans.quality.stores import store_reconciliation
from barograph.sources.dataset import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}\w*", plan, re.MULTILINE))


def test_flattening_avoids_shuffles_and_redundant_parsing(spark, awkward_data, plan_of):
    objects_df = read_table(spark, awkward_data, "raw_objects")
    plan = plan_of(flatten_temperatures(parse_valid_documents(objects_df)))
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Python") == 0
    parsed_types = re.findall(
        r"from_json\(StructField\(hourly,StructType\(StructField\(time,(\w+)", plan
    )
    # Only the first parse runs on every document; the others run on those that fail a cheap check.
    assert sorted(parsed_types) == ["ArrayType", "ArrayType", "VariantType"]


def test_latest_readings_shuffles_once_with_column_pruning_and_filter_pushdown(
    spark, awkward_data, plan_of
):
    plan = plan_of(
        latest_readings(read_table(spark, awkward_data, "curated_forecasts"))
    )
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_max" in plan
    assert "raw_object_key" not in plan and "GreaterThan(temperature_2m_celsius" in plan


def test_payloads_are_hashed_once_and_never_shuffled(spark, awkward_data, plan_of):
    plan = plan_of(payload_digest(spark, awkward_data))
    assert count_plan_nodes(plan, "ArrowEvalPython") == 1
    assert not re.search(r"\) Exchange\nInput.*(body|payload)", plan)


def test_response_classification_uses_no_python_udfs(spark, awkward_data, plan_of):
    assert (
        count_plan_nodes(plan_of(fetch_outage_streaks(spark, awkward_data)), "Python")
        == 0
    )


def test_top_ten_applies_partial_limit_before_shuffle(spark, awkward_data, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        daily_extreme_locations(spark, awkward_data)
    )


def test_reconciliation_reads_no_payloads_and_shuffles_once(
    spark, awkward_data, plan_of
):
    plan = plan_of(store_reconciliation(spark, awkward_data))
    assert "payload" not in plan and count_plan_nodes(plan, "Exchange") == 1


def test_persistence_skill_scans_table_once(spark, awkward_data, plan_of):
    result_df = persistence_skill(spark, awkward_data)
    result_df.collect()
    assert (
        plan_of(result_df).partition("== Initial Plan ==")[0].count("Scan parquet") == 1
    )
