"""Graph algorithms as loops of joins over a table of links, `src` to `dst`.

Each loop runs until its answer is reached, and writes its state to the shared folder now and then. Only
a few totals ever leave the executors.
"""

from collections.abc import Sequence
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tripweave.operators.lookup import Lookup
from tripweave.operators.skew import HotKeys
from tripweave.workspace import (
    checkpointed,
    prepare_for_iteration,
    bind_to_session,
    spilled,
)

_PASSES_PER_ORDER = 3


def distinct_nodes(links: DataFrame) -> DataFrame:
    """Each `node` that a link touches."""
    return links.select(explode(array("src", "dst")).alias("node")).distinct()


def is_self_loop() -> Column:
    """Whether a link leads from a node to itself."""
    return col("src") == col("dst")


def self_loops(nodes: DataFrame) -> DataFrame:
    """A link from each node to itself."""
    return nodes.select(col("node").alias("src"), col("node").alias("dst"))


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Every link and its reverse."""
    ends = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return links.select(inline(ends), *links.drop("src", "dst").columns)


class Adjacency:
    """Stored links that a loop follows many times. The links of a hub are spread over several tasks.

    In a `with` block the links are cached, partitioned and sorted for the join, so only the states move. The
    algorithms give every node a loop, which carries its own state through the join. A plan of several steps
    then grows by one join a step instead of doubling. `links` and all results are in a session of the loop's own.
    """

    def __init__(self, links: DataFrame, also_by: Sequence[str] = ()) -> None:
        self.links = prepare_for_iteration(spilled(links))
        self._hubs = HotKeys(self.links, ["src", *also_by])
        keys = self._hubs.shuffle_keys
        self._sorted = (
            self._hubs.spread(self.links).repartition(*keys).sortWithinPartitions(*keys)
        )

    def __enter__(self) -> Self:
        self._sorted.persist()
        return self

    def __exit__(self, *failure: object) -> None:
        self._sorted.unpersist()

    def follow(self, states: DataFrame) -> DataFrame:
        """The links that leave each `node` of `states` and match its `also_by` columns, with its other columns."""
        return self._hubs.join_spread(
            self._sorted, states.withColumnRenamed("node", "src")
        )


def contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """The links with both ends replaced by the `leader` of their `node`."""
    ends = {"src_": ["src"], "dst_": ["dst"]}
    led = Lookup(leaders.select("node", "leader"), ["node"]).join_each(links, ends)
    return led.drop("src", "dst").withColumnsRenamed(
        {"src_leader": "src", "dst_leader": "dst"}
    )


def resolve_contractions(nodes: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Each `node` with the `lowest` of the nodes that a series of contractions made one, and their `size`."""
    # Later contractions are smaller, so composing from the last keeps all but the final joins small.
    members = None
    for step in reversed([nodes.withColumn("leader", col("node")), *contractions]):
        step = bind_to_session(step.select("node", "leader"), nodes.sparkSession)
        if members is not None:
            onward = Lookup(members.toDF("leader", "onward"), ["leader"])
            step = spilled(
                onward.join(step, "left").select(
                    "node", coalesce("onward", "leader").alias("leader")
                )
            )
        members = step
    groups = members.groupBy("leader").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return Lookup(groups, ["leader"]).join(members).select("node", "lowest", "size")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each `node` with the `lowest` node that links reach from it in any direction, and their `size`.

    In each pass every node joins its neighbour of least hash, and the joined nodes become one. The graph
    shrinks by a constant factor, so even a long chain takes a logarithmic number of passes (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). An order is kept for a few passes, in
    which a star of any size collapses. The first is that of the nodes themselves, which suits shallow trees.
    """
    contractions = []
    links = spilled(_drop_self_loops(symmetrize_edges(links.select("src", "dst"))))
    for pass_no in count():
        if links.isEmpty():
            return resolve_contractions(nodes, contractions)
        seed = pass_no // _PASSES_PER_ORDER
        ends = (
            struct(xxhash64(end, lit(seed)), col(end).alias("node"))
            for end in ("src", "dst")
        )
        least = F.min(F.least(*ends))["node"] if seed else F.min(F.least("src", "dst"))
        links = prepare_for_iteration(links)
        leaders = spilled(
            links.groupBy(col("src").alias("node")).agg(least.alias("leader"))
        )
        links = spilled(_drop_self_loops(contract_edges(links, leaders)))
        contractions.append(leaders)


def _drop_self_loops(links: DataFrame) -> DataFrame:
    return links.where(~is_self_loop()).distinct()


def shortest_paths(
    links: DataFrame, origins: DataFrame, hops_per_plan: int = 4
) -> DataFrame:
    """Each `node` that can be reached from the `origins`, with the least `total` of `cost` to get there.

    Costs must not be negative. Only nodes whose total fell in the last hop offer it to their neighbours.
    """
    moves = links.where(~is_self_loop()).select("src", "dst", "cost")
    stays = self_loops(distinct_nodes(links).union(origins).distinct()).withColumn(
        "cost", lit(0)
    )
    best = F.min(col("total") + col("cost"))
    has_fallen = ~best.eqNullSafe(F.min(when(is_self_loop(), col("total"))))
    # Every node follows its own loop, and only one that fell is joined to its other links as well.
    ways = explode(when(col("fell"), lit([True, False])).otherwise(lit([True])))

    reached = origins.select(
        "node", lit(0).cast("long").alias("total"), lit(True).alias("fell")
    )
    with Adjacency(
        moves.unionByName(stays).withColumn("stays", is_self_loop()), also_by=["stays"]
    ) as adjacency:
        while not reached.where("fell").isEmpty():
            for _ in range(hops_per_plan):
                offers = adjacency.follow(reached.withColumn("stays", ways)).groupBy(
                    col("dst").alias("node")
                )
                reached = offers.agg(best.alias("total"), has_fallen.alias("fell"))
            reached = checkpointed(reached)
    return bind_to_session(reached.drop("fell"), links.sparkSession)
