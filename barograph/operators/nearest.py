"""Exact k-nearest-neighbour search on the sphere, in roughly linear time at any point density."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions import sphere
from barograph.operators.joins import salted_join
from barograph.schemas import LOCATION
from barograph.session import checkpoint

# The cell size halves at each level, from a root cell containing the globe to under a metre.
_ROOT_CELL_SIZE = 8.0
_MAX_GRID_LEVEL = 26


def find_nearest_neighbours(locations: DataFrame, k: int) -> DataFrame:
    """Return each location's `k` nearest neighbours, ordered by distance in whole metres, then id.

    There is no distance limit. `locations` comes from `spatial.get_location_sites`. The search runs
    once per site and retrieves `k + 1` locations, because each location is then excluded from its
    own results.
    """
    search_k = k + 1
    # Among locations that share a site, only those with the lowest ids can rank as neighbours.
    rank_in_site = F.row_number().over(Window.partitionBy("site").orderBy("id"))
    ranked = locations.withColumn("at_site", rank_in_site).filter(
        F.col("at_site") <= search_k
    )
    candidates = checkpoint(
        ranked.withColumn("point", sphere.site_to_unit_vector("site"))
    )

    distance = F.round(sphere.great_circle_m(F.col("origin"), F.col("point"))).cast(
        "bigint"
    )
    distance_window = Window.partitionBy("from_site").orderBy("distance_m", "id")
    nearest_by_site = (
        _join_within_radius(_compute_search_radii(candidates, search_k), candidates)
        .select("from_site", "id", LOCATION, distance.alias("distance_m"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= search_k)
        .groupBy(F.col("from_site").alias("site"))
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "id", LOCATION))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.id != F.col("id")), 1, k
    )
    return (
        salted_join(locations, nearest_by_site, ["site"], spread_by=["id"])
        .select(LOCATION, F.posexplode(neighbours).alias("position", "other"))
        .select(
            LOCATION,
            (F.col("position") + 1).alias("place"),
            F.col(f"other.{LOCATION}").alias("neighbour_name"),
            "other.distance_m",
        )
    )


def _side() -> Column:
    return _ROOT_CELL_SIZE / F.pow(F.lit(2), F.col("level"))


def _cell_key(cell: Column) -> Column:
    """Hash the level and cell into a join key. A hash collision only widens the search."""
    return F.xxhash64("level", cell)


def _assign_grid_cells(candidates: DataFrame, levels: Iterable[int]) -> DataFrame:
    exploded = candidates.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return exploded.withColumn(
        "cell", _cell_key(sphere.grid_cell(F.col("point"), _side()))
    )


def _compute_search_radii(candidates: DataFrame, k: int) -> DataFrame:
    """Compute a search radius (`reach`) per site that is sure to contain its `k` nearest locations.

    Any enclosing cell with at least `k` locations gives an upper bound. The tightest bound is used,
    so the radius is small where sites are dense.
    """
    point = F.col("point")
    cell_members = _assign_grid_cells(candidates, range(_MAX_GRID_LEVEL + 1))
    bounding_cells = (
        cell_members.groupBy("cell")
        .agg(
            sphere.bounding_box(point).alias("box"),
            ((F.count("*") >= k) | (F.min("level") == 0)).alias("is_full"),
        )
        .filter("is_full")
    )
    # The margin includes every location that ties with the k-th after rounding to metres.
    radius = F.min(
        sphere.max_distance_to_box(point, F.col("box"))
    ) + sphere.metres_to_chord(2)
    return checkpoint(
        salted_join(
            cell_members.filter("at_site = 1"),
            bounding_cells,
            ["cell"],
            spread_by=["site"],
        )
        .groupBy(F.col("site").alias("from_site"))
        .agg(radius.alias("reach"))
        .withColumn("origin", sphere.site_to_unit_vector("from_site"))
    )


def _join_within_radius(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each query to the candidates within its radius, using grid cells of a similar size."""
    origin, radius = F.col("origin"), F.col("reach")
    finest_level = F.floor(F.log2(_ROOT_CELL_SIZE / (2.000001 * radius))).cast("int")
    queries = queries.withColumn("level", finest_level)
    probes = queries.withColumn(
        "cell", F.explode(sphere.cells_within_radius(origin, radius, _side()))
    )
    levels_in_use = queries.agg(F.collect_set("level")).first()[0]
    candidate_pairs = salted_join(
        _assign_grid_cells(candidates, levels_in_use),
        probes.withColumn("cell", _cell_key(F.col("cell"))).drop("level"),
        ["cell"],
        spread_by=["id"],
    )
    return candidate_pairs.filter(
        sphere.chord_distance(origin, F.col("point")) <= radius
    )
