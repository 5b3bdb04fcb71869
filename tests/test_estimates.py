"""Tests for model accuracy on held-out data and sketch accuracy against exact results."""

import math
import random
from datetime import date

import numpy as np
import pytest

from barograph import schemas
from barograph.plans.forecasts import sketches
from barograph.plans.models import calibration, climate
from barograph.sources.dataset import read_table
from tests.awkward_data import write_dataset
from tests.builders import time_at, make_curated_row, make_df, collect_dicts, values
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.plain_sql import load_reference_sql


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_bias_correction_reduces_holdout_error(spark, data_dir):
    scored_df = calibration.bias_correction_model(spark, data_dir)
    holdout_sql = f"FROM ({load_reference_sql('verified_forecasts')}) WHERE valid_datetime_utc >= '2025-01-01'"
    assert_same_rows(
        scored_df.drop("corrected_celsius"), run_duckdb_sql(holdout_sql, data_dir)
    )

    predictions = scored_df.toArrow().to_pandas()
    corrected_mae = (
        (predictions.corrected_celsius - predictions.outcome_celsius)
        .abs()
        .mean(skipna=False)
    )
    assert (
        corrected_mae
        <= 0.9
        * (predictions.forecast_celsius - predictions.outcome_celsius).abs().mean()
    )


def test_frost_probability_outperforms_threshold_baseline(spark, data_dir):
    predictions = (
        calibration.frost_probability_model(spark, data_dir).toArrow().to_pandas()
    )
    is_frost = predictions.outcome_celsius < 0
    baseline_error = ((predictions.forecast_celsius < 0) != is_frost).mean()
    assert predictions.frost_probability.between(0, 1).all()
    assert (
        (predictions.frost_probability - is_frost) ** 2
    ).mean() <= 0.8 * baseline_error


def test_prediction_interval_covers_about_80_percent_of_outcomes(spark, data_dir):
    predictions = (
        calibration.forecast_interval_model(spark, data_dir).toArrow().to_pandas()
    )
    in_interval = predictions.outcome_celsius.between(
        predictions.low_celsius, predictions.high_celsius
    )
    assert 0.7 <= in_interval.mean() <= 0.9
    assert 0.7 <= in_interval[predictions.lead_day == 1].mean() <= 0.9


def test_models_fall_back_to_raw_forecast_without_training_data(spark):
    valid_time = time_at(days=40)
    rows = [
        make_curated_row("new", time_at(), valid_time, -8.0),
        make_curated_row("new", valid_time, valid_time, 30.0),
    ]
    curated_df = make_df(spark, rows, schemas.CURATED_SCHEMA)
    scores = {}
    for train, score in calibration.MODELS.values():
        (prediction,) = collect_dicts(calibration.backtest(curated_df, train, score))
        scores |= prediction
    assert scores["corrected_celsius"] == -8.0
    assert scores["frost_probability"] > 0.9
    assert -20 < scores["low_celsius"] < -8.0 < scores["high_celsius"] < 0


def test_calibrated_forecast_removes_known_lead_time_bias(spark, tmp_path):
    rng, rows = random.Random(1), []
    for hour in range(1000):
        outcome = rng.uniform(-8, 8)
        rows.append(make_curated_row("a", time_at(hour), time_at(hour), outcome))
        for lead_days in (1, 2, 4):
            forecast = outcome + lead_days + rng.gauss(0, 0.3)
            rows.append(
                make_curated_row(
                    "a", time_at(hour, days=-lead_days), time_at(hour), forecast
                )
            )
    rows += [
        make_curated_row(name, time_at(2000), time_at(2000, days=4), 2.0)
        for name in ("a", "new", None)
    ]
    dataset_dir = write_dataset(tmp_path, curated_forecasts=rows)

    predictions = collect_dicts(calibration.calibrated_forecast(spark, dataset_dir))

    assert len(predictions) == 2
    for prediction in predictions:
        assert prediction["corrected_celsius"] == pytest.approx(-2, abs=0.2)
        assert prediction["frost_probability"] > 0.8
        assert -3 < prediction["low_celsius"] < -2 < prediction["high_celsius"] < 0


def test_climate_clusters_explain_most_of_the_variance(spark, data_dir):
    clustered_df = climate.location_climate_clusters(spark, data_dir)
    profiles_sql = f"""
        SELECT location_name, avg(celsius) AS mean_celsius, stddev_pop(celsius) AS spread_celsius
        FROM ({load_reference_sql("latest_readings")}) GROUP BY ALL HAVING count(*) >= 24
    """
    assert_same_rows(
        clustered_df.drop("cluster"), run_duckdb_sql(profiles_sql, data_dir)
    )

    locations = clustered_df.toArrow().to_pandas()
    features = locations[["mean_celsius", "spread_celsius"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(locations.cluster).transform("mean")
    assert locations.cluster.between(0, 4).all()
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.35 * np.square(scaled.to_numpy()).sum()
    )


def test_locations_with_identical_features_share_a_cluster(spark, tmp_path):
    rows = [
        make_curated_row(name, time_at(), time_at(hour), 5.0)
        for name in "ab"
        for hour in range(24)
    ]
    clustered_df = climate.cluster_locations(
        make_df(spark, rows, schemas.CURATED_SCHEMA), f"{tmp_path}/model"
    )
    assert values(clustered_df, "cluster") == [0, 0]


@pytest.mark.parametrize("source", ["data_dir", "awkward_data"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    exact_sql = """
        SELECT location_name, list(temperature_2m_celsius) AS temperatures FROM curated_forecasts
        WHERE location_name IS NOT NULL AND isfinite(temperature_2m_celsius) GROUP BY ALL
    """
    expected = dict(zip(*run_duckdb_sql(exact_sql, dataset_dir).to_pydict().values()))
    estimates = collect_dicts(sketches.approx_temperature_quantiles(spark, dataset_dir))
    assert len(estimates) == len(expected)
    for row in estimates:
        temperatures = np.array(expected[row["location_name"]])
        assert row["row_count"] == len(temperatures)
        for name, fraction in sketches.QUANTILES.items():
            assert (temperatures < row[name]).sum() <= (fraction + 0.01) * len(
                temperatures
            ) + 1
            assert (temperatures <= row[name]).sum() >= (fraction - 0.01) * len(
                temperatures
            ) - 1


@pytest.mark.parametrize("source", ["data_dir", "awkward_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    exact_sql = """
        SELECT
            period, period_start, count(*), count(DISTINCT location_name),
            count(DISTINCT raw_object_key), count(DISTINCT (location_name, valid_datetime_utc))
        FROM (SELECT *, valid_datetime_utc::DATE AS day FROM curated_forecasts), LATERAL (VALUES
            ('day', day),
            ('month', date_trunc('month', day)::DATE),
            ('range', if(day BETWEEN '2024-12-30' AND '2025-01-02', DATE '2024-12-30', NULL))
        ) AS periods(period, period_start)
        WHERE location_name IS NOT NULL AND period_start IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    start_date = date(2024, 12, 30)
    end_date = date(2025, 1, 2)
    sketches_df = sketches.build_daily_sketches(
        read_table(spark, dataset_dir, "curated_forecasts")
    )
    estimates = sorted(sketches.approx_distinct_coverage(spark, dataset_dir).collect())
    estimates.append(
        (
            "range",
            start_date,
            *sketches.estimate_coverage_between(
                sketches_df, start_date, end_date
            ).first(),
        )
    )

    expected_rows = zip(*run_duckdb_sql(exact_sql, dataset_dir).to_pydict().values())
    for estimate, expected in zip(estimates, expected_rows, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
