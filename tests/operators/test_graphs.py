from itertools import combinations

from tests import brute_force
from tests.comparison import assert_same_rows, largest_task_share, collect_rows
from tests.made_up import make_df
from tripweave.operators.communities import find_communities
from tripweave.operators.graphs import Adjacency, connected_components, shortest_paths
from tripweave.operators.pagerank import pagerank


def make_nodes_df(spark, nodes):
    return make_df(spark, "node int", [(node,) for node in nodes])


def make_edges_df(spark, edge_values, column_ddl):
    return make_df(
        spark,
        f"src int, dst int, {column_ddl}",
        [(*edge, value) for edge, value in edge_values.items()],
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = {(node + 1, node) for node in range(-5, 300)} | {
        (1000, leaf) for leaf in range(990, 1020)
    }
    nodes = {node for edge in edges for node in edge} | {2**31 - 1}
    result_df = connected_components(
        make_nodes_df(spark, nodes), make_df(spark, "src int, dst int", sorted(edges))
    )
    assert_same_rows(result_df, brute_force.components(nodes, edges))


def test_shortest_paths_minimize_cost_and_respect_edge_direction(spark):
    costs = {(node, node + 1): 1 for node in range(10)} | {
        (0, 10): 11,
        (10, 11): 2**31 - 1,
        (12, 0): 1,
        (20, 6): 9,
    }
    result_df = shortest_paths(
        make_edges_df(spark, costs, "cost int"), make_nodes_df(spark, [0, 20, 30])
    )
    assert_same_rows(
        result_df, brute_force.shortest_path_costs(costs, {0, 20, 30}).items()
    )


def test_pagerank_converges_on_cycle_chain_and_dangling_node(spark):
    weights = {(1, 2): 1, (2, 1): 5, (3, 1): 2, (3, 4): 7} | {
        (node, node + 1): 1 for node in range(10, 22)
    }
    result_df = pagerank(make_edges_df(spark, weights, "weight bigint"), tolerance=1e-9)
    assert_same_rows(result_df, brute_force.pagerank(weights).items(), tolerance=2e-9)


def test_pagerank_of_empty_graph_is_empty(spark):
    assert collect_rows(pagerank(make_edges_df(spark, {}, "weight bigint"))) == []


def test_finds_one_community_per_clique_in_ring(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        (4, 5),
        (9, 10),
        (14, 15),
        (19, 0),
    ]
    edges_df = make_edges_df(
        spark, dict.fromkeys(edges, 1 / len(edges)), "weight double"
    )
    result_df = find_communities(make_nodes_df(spark, range(21)), edges_df)
    assert_same_rows(
        result_df,
        [(node, clique[0], 5) for clique in cliques for node in clique] + [(20, 20, 1)],
    )


def test_high_degree_node_edges_are_distributed_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tripweave.workspace._MOST_ROWS_PER_TASK", 2_500)
    edges_df = spark.range(0, 20_000, numPartitions=16).selectExpr(
        "int(if(id % 4 > 0, 0, id)) AS src", "int(id) AS dst"
    )
    joined_df = Adjacency(edges_df).follow(make_nodes_df(spark, range(20_000)))
    assert joined_df.count() == 20_000
    assert largest_task_share(joined_df) < 0.5


def test_shortest_paths_expand_only_frontier_nodes(spark, monkeypatch):
    original_follow, frontiers = Adjacency.follow, []

    def follow_spy(adjacency, states):
        frontiers.append(
            collect_rows(
                original_follow(adjacency, states).where("src <> dst").select("src")
            )
        )
        return original_follow(adjacency, states)

    monkeypatch.setattr(Adjacency, "follow", follow_spy)
    shortest_paths(
        make_edges_df(spark, {(node, node + 1): 1 for node in range(3)}, "cost int"),
        make_nodes_df(spark, [0]),
    )
    assert frontiers == [[(0,)], [(1,)], [(2,)], []]


def test_adjacency_does_not_modify_caller_session_config(spark, configure):
    configure({"spark.tripweave.trial": "on"})
    original_conf = spark.conf.getAll
    with Adjacency(make_edges_df(spark, {(1, 2): 1}, "cost int")) as adjacency:
        assert spark.conf.getAll == original_conf
        isolated_conf = adjacency.follow(make_nodes_df(spark, [1])).sparkSession.conf
        assert (
            isolated_conf.get("spark.sql.adaptive.enabled"),
            isolated_conf.get("spark.tripweave.trial"),
        ) == ("false", "on")
