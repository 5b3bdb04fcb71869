"""Tests for grid-based spatial searches on dense clusters against all-pairs reference SQL."""

import random

import pytest

from barograph.operators.spatial import SiteGrid, get_location_sites
from barograph.plans.geography.groups import (
    frost_event_tracking,
    location_proximity_groups,
    track_frost,
)
from barograph.plans.geography.neighbours import (
    find_nearest,
    nearest_locations,
    neighbour_consistency,
)
from barograph.schemas import CONFIG_SCHEMA, CURATED_SCHEMA
from tests.awkward_data import write_dataset
from tests.builders import time_at, make_curated_row, make_df, make_location, values
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.plain_sql import load_reference_sql

# Centre, half-width in degrees, and number of locations.
POINT_CLUSTERS = [
    ((48, 11), 0, 60),
    ((48, 11), 0.00002, 60),
    ((48.4496, 11), 0.0005, 40),
    ((47.865, 11), 0.0002, 40),
    ((-20, 180), 1.0, 150),
    ((5, 60), 0.4, 100),
    ((0, 0), 89, 40),
]


def generate_point_cluster(
    rng: random.Random, centre: tuple, half_width: float, size: int
) -> list[tuple]:
    points = [
        [coord + rng.uniform(-half_width, half_width) for coord in centre]
        for _ in range(size)
    ]
    return [(latitude, (longitude + 180) % 360 - 180) for latitude, longitude in points]


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    rng = random.Random(1)
    points = [
        point for spec in POINT_CLUSTERS for point in generate_point_cluster(rng, *spec)
    ]
    points += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(40)]
    rng.shuffle(points)
    config_rows = [
        make_location(i, f"place {i}", *point) for i, point in enumerate(points)
    ]
    curated_rows = [
        make_curated_row(
            row["location_name"], time_at(), time_at(hour), round(rng.uniform(-2, 6), 1)
        )
        for row in config_rows
        for hour in rng.sample([0, 0.5, 1, 23, 24, 48, 72], 5)
    ]
    dataset_dir = tmp_path_factory.mktemp("crowded")
    return write_dataset(
        dataset_dir, ingestion_config=config_rows, curated_forecasts=curated_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        nearest_locations,
        neighbour_consistency,
        location_proximity_groups,
        frost_event_tracking,
    ],
)
def test_spatial_queries_match_reference_sql_on_dense_clusters(
    spark, crowded_data, query
):
    expected = run_duckdb_sql(load_reference_sql(query.__name__), crowded_data)
    assert_same_rows(query(spark, crowded_data), expected)


def test_grid_avoids_enumerating_all_pairs_in_dense_cluster(spark):
    points = generate_point_cluster(random.Random(2), (48, 11), 0.05, 3000)
    config_df = make_df(
        spark,
        [make_location(n, f"{n}", *point) for n, point in enumerate(points)],
        CONFIG_SCHEMA,
    )
    grid = SiteGrid(get_location_sites(config_df), 50_000)
    assert grid.cover().count() <= 8 * len(points)
    assert grid.links().count() <= 28


def test_frost_events_link_consecutive_days_by_location_not_coordinates(spark):
    config_df = make_df(
        spark, [make_location(1, "a", 5, 5), make_location(2, "b", 5, 5)], CONFIG_SCHEMA
    )
    frost_days = [("a", 0), ("b", 1), ("b", 2)]
    rows = [
        make_curated_row(name, time_at(), time_at(days=day), -1.0)
        for name, day in frost_days
    ]
    events_df = track_frost(config_df, make_df(spark, rows, CURATED_SCHEMA))
    assert values(events_df, "first_location", "frost_days") == [("a", 1), ("b", 2)]


def test_find_nearest_handles_antipodal_locations(spark):
    config_df = make_df(
        spark,
        [make_location(1, "here", 10, 20), make_location(2, "there", -10, -160)],
        CONFIG_SCHEMA,
    )
    assert values(find_nearest(config_df), "location_name", "place", "distance_m") == [
        ("here", 1, 20_015_087),
        ("there", 1, 20_015_087),
    ]
