"""Exact radius searches that avoid enumerating all pairs in dense areas.

Rows with the same coordinates are first deduplicated into one *site*. Sites are then indexed in a
hierarchical grid, where a cell's bounding box lets a query accept or prune all of its sites at
once. Only cells that intersect the search boundary are expanded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions import sphere
from barograph.operators.joins import salted_join
from barograph.schemas import COORDINATES, LOCATION
from barograph.session import checkpoint

_CELL_SPLIT_FACTOR = 4
# Leaf level of the grid, where each site has its own cell.
_SITE_CELL_LEVEL = 8


def get_location_sites(config: DataFrame) -> DataFrame:
    """Return the `id`, name and `site` of each location with valid coordinates."""
    return config.filter(sphere.is_valid_coordinate(*COORDINATES)).select(
        "id", LOCATION, sphere.encode_site_id(*COORDINATES).alias("site")
    )


class SiteGrid:
    """Hierarchical grid index over a DataFrame's `site` column, for fixed-radius searches.

    Sites are only compared within the same `by` group. Level 0 cells are small enough that all
    sites in a cell are within the radius of each other.
    """

    def __init__(self, df: DataFrame, radius_m: float, by: Sequence[str] = ()):
        self.by = list(by)
        self.reach = sphere.metres_to_chord(radius_m)
        self._side = self.reach / math.sqrt(3) * (1 - 1e-9)
        sites = df.select(*by, "site").distinct()
        self._sites = checkpoint(
            sites.withColumn("point", sphere.site_to_unit_vector("site"))
        )
        self._cells = checkpoint(
            self.members()
            .withColumn("parent", self._cell_at(F.col("level") - 1))
            .groupBy(*by, "level", "parent", "cell")
            .agg(
                sphere.bounding_box(F.col("point")).alias("box"),
                sphere.site_to_unit_vector(F.min("site")).alias("sample"),
            )
        )

    def members(self) -> DataFrame:
        """Return the `cell` containing each site at each `level`."""
        levels = F.explode(F.sequence(F.lit(0), F.lit(_SITE_CELL_LEVEL)))
        leaf_cell = F.struct(*[F.col("site").alias(axis) for axis in "xyz"])
        level = F.col("level")
        cell = F.when(level < _SITE_CELL_LEVEL, self._cell_at(level)).otherwise(
            leaf_cell
        )
        return self._sites.withColumn("level", levels).withColumn("cell", cell)

    def home(self) -> Column:
        """Return the level 0 cell containing a row's `site`."""
        return sphere.grid_cell(sphere.site_to_unit_vector("site"), self._side)

    def cover(self) -> DataFrame:
        """For each site, return cells (`level`, `cell`) covering exactly the sites in its radius.

        The covering includes the site itself. A dense cluster entirely within the radius needs only
        a few cells, regardless of how many sites it has.
        """
        queries, result = self._searches(), None
        is_inside = (
            sphere.max_distance_to_box(F.col("point"), F.col("box")) <= self.reach
        )
        for level in range(_SITE_CELL_LEVEL + 1):
            candidates = self._open(queries, level).withColumn("is_inside", is_inside)
            candidates = checkpoint(candidates.drop("box", "sample"))
            contained = candidates.filter("is_inside").select(
                *self.by, "site", "level", "cell"
            )
            result = contained if result is None else result.unionByName(contained)
            queries = self._deeper(candidates.filter("NOT is_inside"), [])
            if queries.isEmpty():
                break
        return result

    def links(self) -> DataFrame:
        """Return level 0 cell pairs (`home`, `target`) connected by two sites within the radius.

        One matching site pair is enough, so the search between two cells stops at the first match.
        """
        pair_keys = [*self.by, "home", "target"]
        queries = self._searches().withColumn("home", self._cell_at(F.lit(0)))
        result = None
        is_sample_in_radius = (
            sphere.chord_distance(F.col("point"), F.col("sample")) <= self.reach
        )
        for level in range(_SITE_CELL_LEVEL + 1):
            candidates = self._open(queries, level).withColumn(
                "is_witness", is_sample_in_radius
            )
            if level == 0:
                candidates = candidates.withColumn("target", F.col("cell")).filter(
                    "home < target"
                )
            candidates = checkpoint(candidates.drop("box", "sample"))
            linked_pairs = candidates.filter("is_witness").select(*pair_keys).distinct()
            result = (
                linked_pairs if result is None else result.unionByName(linked_pairs)
            )
            unresolved = salted_join(
                candidates.filter("NOT is_witness"),
                linked_pairs,
                pair_keys,
                "anti",
                spread_by=["site"],
            )
            queries = checkpoint(self._deeper(unresolved, ["home", "target"]))
            if queries.isEmpty():
                break
        return result

    def _cell_at(self, level: Column) -> Column:
        return sphere.grid_cell(
            F.col("point"), self._side / F.pow(F.lit(_CELL_SPLIT_FACTOR), level)
        )

    def _searches(self) -> DataFrame:
        """Build the initial queries: one per site and level -1 `parent` cell within its radius."""
        parents = sphere.cells_within_radius(
            F.col("point"), self.reach, self._side * _CELL_SPLIT_FACTOR
        )
        return self._sites.withColumn("parent", F.explode(parents))

    def _open(self, queries: DataFrame, level: int) -> DataFrame:
        """Join each query to its `parent`'s child cells, pruning those fully outside the radius."""
        cells = self._cells.filter(F.col("level") == level)
        candidates = salted_join(
            queries, cells, [*self.by, "parent"], spread_by=["site"]
        )
        return candidates.filter(
            sphere.min_distance_to_box(F.col("point"), F.col("box")) <= self.reach
        )

    def _deeper(self, candidates: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        return candidates.select(
            *self.by, "site", "point", *extra_cols, F.col("cell").alias("parent")
        )
