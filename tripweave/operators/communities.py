"""Louvain community detection (Blondel et al., 2008) on weighted graphs, implemented with joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    rint,
    struct,
    when,
)

from tripweave.operators.graphs import (
    Adjacency,
    symmetrize_edges,
    contract_edges,
    resolve_contractions,
    is_self_loop,
    self_loops,
    distinct_nodes,
)
from tripweave.operators.lookup import Lookup
from tripweave.operators.skew import with_group_sum
from tripweave.workspace import spilled


def find_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0, min_share: float = 0.0
) -> DataFrame:
    """Return each `node` with its community's minimum node id (`lowest`) and `size`.

    Each edge's `weight` is a fraction of its own network's total weight, so separate networks of any size
    can be processed in one run. A higher `resolution` gives smaller communities. Local moves run to convergence,
    then each community is contracted into one node; this repeats until no communities merge. Finally, communities
    whose internal weight share is below `min_share` are merged with neighbours until none remain.
    """
    edges = spilled(edges.select("src", "dst", (col("weight") / 2).alias("weight")))
    level_edges = symmetrize_edges(edges).unionByName(
        self_loops(distinct_nodes(edges)).withColumn("weight", lit(0.0))
    )
    contractions = []
    while True:
        with Adjacency(_sum_edge_weights(level_edges)) as adjacency:
            assignments = _move_nodes(adjacency, resolution)
        if assignments is None:
            return resolve_contractions(
                nodes,
                contractions + _merge_weak_communities(adjacency.links, min_share),
            )
        contractions.append(assignments)
        level_edges = contract_edges(adjacency.links, assignments)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _merge_weak_communities(edges: DataFrame, min_share: float) -> list[DataFrame]:
    """Return the contractions needed for every node's self-loop to hold at least `min_share` of its weight.

    A weak node (one below the threshold) selects the neighbour with the smallest modularity loss, preferring
    another weak node because that fixes both at once. Two weak nodes merge only if the choice is mutual;
    otherwise chained merges would collapse entire towns into one community.
    """
    is_weak = F.sum(when(is_self_loop(), col("weight"))) < (min_share - 1e-12) * F.sum(
        "weight"
    )
    gain = rint(1e12 * (col("weight") - col("src_volume") * col("dst_volume")))
    priority = struct(
        (col("src_leaks") & col("dst_leaks")).alias("both_leak"), gain, "src", "dst"
    )
    contractions = []
    while True:
        by_node = edges.groupBy(col("src").alias("node"))
        nodes = spilled(
            by_node.agg(F.sum("weight").alias("volume"), is_weak.alias("leaks"))
        )
        if nodes.where("leaks").isEmpty():
            return contractions
        pairs = Lookup(nodes, ["node"]).join_each(
            edges.where("src < dst"), {"src_": ["src"], "dst_": ["dst"]}
        )
        weak_endpoints = array_compact(
            array(*(when(col(f"{end}_leaks"), col(end)) for end in ("src", "dst")))
        )
        proposals = (
            pairs.withColumn("node", explode(weak_endpoints))
            .groupBy("node")
            .agg(F.max(priority).alias("pair"))
        )
        pair_votes = proposals.groupBy("pair").agg(
            F.max("node").alias("node"), count("*").alias("votes")
        )
        merges = pair_votes.where("votes = 2 OR NOT pair.both_leak")
        leader = expr(
            "coalesce(if(node = pair.src, pair.dst, pair.src), node) AS leader"
        )
        contractions.append(
            spilled(nodes.join(merges, "node", "left").select("node", leader))
        )
        edges = spilled(_sum_edge_weights(contract_edges(edges, contractions[-1])))


def _move_nodes(adjacency: Adjacency, resolution: float) -> DataFrame | None:
    """Run local moves and return each `node` with its community id (`leader`), or None if no node moves.

    Nodes move only to larger communities, so the largest one that changes always grows, which guarantees termination.
    """
    degrees = adjacency.links.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = singletons = degrees.withColumn("leader", col("node"))
    with_volumes = assignments.withColumn("volume", col("degree"))
    while True:
        updated = spilled(
            _run_local_move_pass(adjacency, assignments, with_volumes, resolution)
        )
        if updated.where("leader <> previous").isEmpty():
            return None if assignments is singletons else assignments
        assignments = updated.drop("previous")
        with_volumes = with_group_sum(
            assignments, "leader", "degree", "volume", row_id="node"
        )


def _run_local_move_pass(
    adjacency: Adjacency,
    assignments: DataFrame,
    with_volumes: DataFrame,
    resolution: float,
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain, if larger than its own.

    All nodes move simultaneously. Without the size constraint they would swap communities, or join one just as
    its members leave. A node whose best candidate is smaller stays; using the second best would degrade the result.
    """
    # Round both values so that floating-point summation order cannot affect tie-breaking.
    gain = f"rint(1e9 * (pull / degree - {resolution:e} * (volume - if(option = leader, degree, 0))))"
    size = "struct(rint(1e12 * volume) AS volume, option)"
    return (
        adjacency.follow(with_volumes.drop("degree"))
        .withColumnsRenamed({"dst": "node", "leader": "option"})
        .groupBy("node", "option")
        .agg(
            expr("sum(if(src = node, 0, weight)) AS pull"),
            expr("max(volume) AS volume"),
        )
        .join(assignments.hint("merge"), "node")
        .selectExpr(
            "node",
            "degree",
            f"{gain} AS gain",
            "option = leader AS stays",
            f"{size} AS size",
        )
        .groupBy("node", "degree")
        .agg(
            expr("max(struct(gain, stays, size)).size AS best"),
            expr("max(size) FILTER (WHERE stays) AS own"),
        )
        .selectExpr(
            "node",
            "degree",
            "greatest(best, own).option AS leader",
            "own.option AS previous",
        )
    )
