"""Graph analytics on the station network. Trips are scanned once and aggregated into routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, when, zeroifnull

from tripweave.operators.communities import find_communities
from tripweave.operators.graphs import (
    symmetrize_edges,
    connected_components,
    is_self_loop,
    distinct_nodes,
    shortest_paths,
)
from tripweave.operators.lookup import Lookup
from tripweave.operators.medians import lower_median
from tripweave.operators.pagerank import pagerank
from tripweave.operators.rows import first_per_key
from tripweave.operators.stations import known_codes, station_per_code
from tripweave.operators.trips import route_edges, filter_timed_rides
from tripweave.schemas import STATION_CODE_COL, END_CODE_COL, ROUTE_KEY, START_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed, spilled

_EDGE_ENDPOINTS = {"src_": ["src"], "dst_": ["dst"]}


def station_ranks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's PageRank `score`, its stationary probability in a trip-weighted random walk."""
    edges = _induced_edges(route_edges(trips), known_codes(stations, "node"))
    return pagerank(edges).withColumnRenamed("node", STATION_CODE_COL)


def bike_pools(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each station with trips to a connected `component`, identified by its lowest station code."""
    routes = spilled(route_edges(trips).drop("weight"))
    nodes = spilled(
        distinct_nodes(routes).join(known_codes(stations, "node"), "node", "semi")
    )
    components = connected_components(nodes, _induced_edges(routes, nodes))
    return components.withColumnsRenamed(
        {"node": STATION_CODE_COL, "lowest": "component", "size": "component_size"}
    )


def times_from_hubs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the shortest ride time from any hub to each station, using median route durations as edge costs.

    A system's hub is its station with the most departures.
    """
    medians = lower_median(filter_timed_rides(trips), ROUTE_KEY, "duration_sec")
    routes = medians.withColumnsRenamed(
        {
            START_CODE_COL: "src",
            END_CODE_COL: "dst",
            "n_rows": "n_trips",
            "median": "cost",
        }
    )
    edges = spilled(_induced_edges(routes, known_codes(stations, "node")))
    departures = edges.select("src", "n_trips").union(edges.select("dst", lit(0)))
    nodes = departures.groupBy(col("src").alias(STATION_CODE_COL)).agg(
        F.sum("n_trips").alias("n_departures")
    )

    hub_candidates = nodes.join(
        station_per_code(stations, "system_id"), STATION_CODE_COL
    ).where(isnotnull("system_id"))
    hubs = first_per_key(
        hub_candidates, ["system_id"], [desc("n_departures"), STATION_CODE_COL]
    )
    path_costs = shortest_paths(
        edges, checkpointed(hubs.select(col(STATION_CODE_COL).alias("node")))
    )
    ride_times = nodes.join(
        path_costs.withColumnsRenamed({"node": STATION_CODE_COL, "total": "ride_sec"}),
        STATION_CODE_COL,
        "left",
    )
    # All edge costs are positive, so only hubs have a ride time of zero.
    return ride_times.select(
        STATION_CODE_COL, col("ride_sec").eqNullSafe(0).alias("is_hub"), "ride_sec"
    )


def service_zones(
    trips: DataFrame,
    stations: DataFrame,
    resolution: float = 1.0,
    min_share: float = 0.5,
) -> DataFrame:
    """Group each system's stations into service zones using community detection on the trip graph.

    Returns one row per station that belongs to a system. A `zone` is identified by its lowest station code.
    `n_trips` counts trips to and from other stations in the same system, and `zone_share` is the fraction of
    those that stay within the zone. Aggregated over a zone's stations, that fraction is at least `min_share`.
    """
    station_systems = checkpointed(
        station_per_code(stations, "system_id").where(isnotnull("system_id"))
    )
    routes = Lookup(station_systems, [STATION_CODE_COL]).join_each(
        spilled(route_edges(trips).where(~is_self_loop())), _EDGE_ENDPOINTS
    )
    edges = routes.where("src_system_id = dst_system_id").withColumnRenamed(
        "src_system_id", "system_id"
    )
    system_totals = Lookup(
        edges.groupBy("system_id").agg(F.sum("weight").alias("system_trips")),
        ["system_id"],
    )
    normalized_edges = system_totals.join(edges).withColumn(
        "weight", col("weight") / col("system_trips")
    )
    communities = find_communities(
        station_systems.select(col(STATION_CODE_COL).alias("node")),
        normalized_edges,
        resolution,
        min_share,
    )
    zones = spilled(
        communities.withColumnsRenamed(
            {"node": STATION_CODE_COL, "lowest": "zone", "size": "zone_size"}
        )
    )
    return (
        station_systems.join(zones, STATION_CODE_COL)
        .join(_zone_traffic(edges, zones), STATION_CODE_COL, "left")
        .select(
            "system_id",
            STATION_CODE_COL,
            "zone",
            "zone_size",
            zeroifnull("n_trips").alias("n_trips"),
            "zone_share",
        )
    )


def _induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in `nodes`, excluding self-loops."""
    node_lookup = Lookup(nodes.withColumn("is_known", lit(True)), ["node"])
    flagged_edges = node_lookup.join_each(
        spilled(edges.where(~is_self_loop())), _EDGE_ENDPOINTS
    )
    return flagged_edges.where("src_is_known AND dst_is_known").select(*edges.columns)


def _zone_traffic(edges: DataFrame, zones: DataFrame) -> DataFrame:
    edges_with_zones = Lookup(
        zones.select(STATION_CODE_COL, "zone"), [STATION_CODE_COL]
    ).join_each(edges, _EDGE_ENDPOINTS)
    intra_zone_weight = when(
        col("src_zone") == col("dst_zone"), col("weight")
    ).otherwise(0)
    return (
        symmetrize_edges(edges_with_zones)
        .groupBy(col("src").alias(STATION_CODE_COL))
        .agg(
            F.sum("weight").alias("n_trips"),
            (F.sum(intra_zone_weight) / F.sum("weight")).alias("zone_share"),
        )
    )


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for a dataset's stations to show where bikes tend to end up."""
    return station_ranks(*read_tables(spark, data_dir, "trips", "stations"))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of a dataset's station graph."""
    return bike_pools(*read_tables(spark, data_dir, "trips", "stations"))


def ride_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest ride time from a hub to each station in a dataset."""
    return times_from_hubs(*read_tables(spark, data_dir, "trips", "stations"))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each system in a dataset into service zones."""
    return service_zones(*read_tables(spark, data_dir, "trips", "stations"))
