"""Connected components of locations linked by distance, shared payloads or frost events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.documents import has_hourly_object
from barograph.operators.captures import get_valid_documents
from barograph.operators.components import assign_connected_components
from barograph.operators.joins import salted_join
from barograph.operators.requests import get_configured_locations
from barograph.operators.spatial import SiteGrid, get_location_sites
from barograph.plans.forecasts.current import aggregate_by_location_and_day
from barograph.schemas import CELSIUS, LOCATION
from barograph.session import checkpoint
from barograph.sources.dataset import read_table

REDUNDANCY_RADIUS_M = 15_000
FROST_SPREAD_RADIUS_M = 50_000


def _cell_node_id(cell: Column, *prefix: Column) -> Column:
    return F.concat_ws(" ", *prefix, cell.x, cell.y, cell.z)


def _with_group_columns(members: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add each component's minimum `key` as `output_col`, and its row count as `group_size`."""
    members = checkpoint(members)
    groups = members.groupBy("component").agg(
        F.min(key).alias(output_col), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], spread_by=[key])


def group_by_distance(
    config: DataFrame, radius_m: float = REDUNDANCY_RADIUS_M
) -> DataFrame:
    """Cluster locations connected by hops of at most `radius_m` to find possibly redundant fetches.

    Graph nodes are small grid cells rather than locations, so a dense area needs only a few nodes.
    """
    locations = get_location_sites(config)
    grid = SiteGrid(locations, radius_m)
    edges = grid.links().select(
        _cell_node_id(F.col("home")), _cell_node_id(F.col("target"))
    )
    nodes = locations.withColumn("node", _cell_node_id(grid.home()))
    members = assign_connected_components(nodes, "node", edges, ["id"])
    return _with_group_columns(members, "id", "group_id").select(
        "id", LOCATION, "group_id", "group_size"
    )


def location_proximity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a dataset's locations using single linkage with a 15 km threshold."""
    return group_by_distance(read_table(spark, data_dir, "ingestion_config"))


def group_by_payload(responses: DataFrame) -> DataFrame:
    """Group locations that received identical forecasts and so suppress each other as duplicates.

    Payloads without hourly data are ignored. Each location is linked only to the first location
    that shares its payload, so there are never more edges than responses.
    """
    forecasts = get_valid_documents(responses).filter(has_hourly_object("payload"))
    location_digests = checkpoint(forecasts.select(LOCATION, "file_digest").distinct())
    payloads = location_digests.groupBy("file_digest").agg(
        F.min(LOCATION).alias("first_location"), (F.count("*") > 1).alias("is_shared")
    )
    links = checkpoint(
        salted_join(location_digests, payloads, ["file_digest"], spread_by=[LOCATION])
    )
    locations = links.groupBy(LOCATION).agg(
        F.count_if("is_shared").alias("shared_digests")
    )
    edges = links.select(LOCATION, "first_location")
    members = assign_connected_components(locations, LOCATION, edges, [LOCATION])
    grouped = _with_group_columns(members, LOCATION, "group_name")
    return grouped.select(LOCATION, "group_name", "group_size", "shared_digests")


def shared_payload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a dataset's locations by shared forecast payloads."""
    return group_by_payload(read_table(spark, data_dir, "fetch_responses"))


def track_frost(
    config: DataFrame, curated: DataFrame, radius_m: float = FROST_SPREAD_RADIUS_M
) -> DataFrame:
    """Cluster frost days across nearby locations and consecutive dates into one row per event."""
    daily_lows = aggregate_by_location_and_day(
        curated, F.min(CELSIUS).alias("low")
    ).filter("low < 0")
    frost_days = checkpoint(
        daily_lows.join(get_location_sites(get_configured_locations(config)), LOCATION)
    )
    grid = SiteGrid(frost_days, radius_m, by=["valid_date"])

    date = F.col("valid_date")
    previous_date = F.date_sub("valid_date", 1)
    spatial_edges = grid.links().select(
        _cell_node_id(F.col("home"), date), _cell_node_id(F.col("target"), date)
    )
    next_days = frost_days.select(LOCATION, F.date_add(date, 1).alias("valid_date"))
    temporal_edges = frost_days.join(
        next_days, [LOCATION, "valid_date"], "semi"
    ).select(
        _cell_node_id(grid.home(), date), _cell_node_id(grid.home(), previous_date)
    )

    nodes = frost_days.withColumn("node", _cell_node_id(grid.home(), date))
    earliest = F.min(F.struct(date, LOCATION))
    return (
        assign_connected_components(
            nodes, "node", spatial_edges.union(temporal_edges), [LOCATION]
        )
        .groupBy("component")
        .agg(
            earliest.valid_date.alias("first_date"),
            earliest[LOCATION].alias("first_location"),
            F.max(date).alias("last_date"),
            F.count_distinct(LOCATION).alias("locations"),
            F.count("*").alias("frost_days"),
            F.min("low").alias("min_celsius"),
        )
        .drop("component")
    )


def frost_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frost events in a dataset's current forecast."""
    config = read_table(spark, data_dir, "ingestion_config")
    return track_frost(config, read_table(spark, data_dir, "curated_forecasts"))
