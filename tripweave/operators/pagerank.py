"""PageRank with a guaranteed error tolerance, computed in few passes over the edges.

Let A be the damped transition matrix, with edge weights normalized per source. The scores are proportional
to the solution of x = 1 + A x, even when dangling nodes distribute their score uniformly. Each node's
relative error is bounded by the largest entry of the residual r = 1 + A x - x.

Power iteration adds r, A r, A A r and so on to x. Disconnected components, such as separate towns, cause
worst-case convergence of over a hundred passes. This module computes a few of these powers and adds their
best linear combination instead (restarted GMRES; Saad and Schultz, 1986), which takes about a third as many.
"""

from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, zeroifnull

from tripweave.operators.graphs import Adjacency, self_loops, distinct_nodes
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.workspace import checkpointed, bind_to_session, spilled


class _Estimate(NamedTuple):
    """An approximate solution: `x` and `residual` per `node`, plus aggregates over all nodes."""

    nodes: DataFrame
    residual_sum: float
    residual_max: float
    x_sum: float


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_restart: int = 8,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Edges must have a positive `weight`. Scores sum to 1."""
    edges = spilled(edges)
    if edges.isEmpty():
        return distinct_nodes(edges).withColumn("score", lit(0.0))
    out_weights = Lookup(
        edges.groupBy("src").agg(F.sum("weight").alias("outgoing")), ["src"]
    )
    transitions = out_weights.join(edges).select(
        "src", "dst", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # These self-loops have a null `share`; they only pass each node's own columns to the next step.
    entries = transitions.unionByName(
        self_loops(distinct_nodes(edges)), allowMissingColumns=True
    )
    with Adjacency(entries) as matrix:
        solution = _solve(matrix, tolerance, steps_per_restart)
    return bind_to_session(solution.nodes, edges.sparkSession).select(
        "node", (col("x") / solution.x_sum).alias("score")
    )


def _solve(matrix: Adjacency, tolerance: float, steps_per_restart: int) -> _Estimate:
    power_cols = [f"power{exponent}" for exponent in range(steps_per_restart + 1)]
    nodes = matrix.links.where(isnull("share")).selectExpr(
        "src AS node", "0D AS x", "1D AS residual"
    )
    while True:
        krylov_df = checkpointed(_with_powers(nodes, matrix, power_cols))
        # Power iteration (unit weights) always reduces the residual's L1 norm, so the better candidate cannot stall.
        candidates = _evaluate_candidates(
            krylov_df,
            power_cols,
            [_least_squares_weights(krylov_df, power_cols), np.ones(steps_per_restart)],
        )
        best = min(candidates, key=lambda estimate: estimate.residual_sum)
        if best.residual_max <= tolerance:
            return best
        nodes = best.nodes


def _with_powers(
    nodes: DataFrame, matrix: Adjacency, power_cols: list[str]
) -> DataFrame:
    """Replace the residual r with the Krylov vectors r, A r, A A r and so on, stored in `power_cols`."""
    nodes = nodes.withColumnRenamed("residual", power_cols[0])
    for prev_col, next_col in pairwise(power_cols):
        passthrough_cols = (
            expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in nodes.drop("node").columns
        )
        incoming_sum = F.sum(col("share") * col(prev_col))
        nodes = (
            matrix.follow(nodes)
            .groupBy(col("dst").alias("node"))
            .agg(*passthrough_cols, zeroifnull(incoming_sum).alias(next_col))
        )
    return nodes


def _residual_update_matrix(size: int) -> np.ndarray:
    """Build the matrix that maps update weights to the change in the residual.

    Adding power i to x subtracts power i from the residual and adds power i + 1.
    """
    return np.eye(size, size - 1, k=-1) - np.eye(size, size - 1)


def _least_squares_weights(nodes: DataFrame, power_cols: list[str]) -> np.ndarray:
    """Solve for the update weights, one per power except the last, that minimize the sum of squared residuals."""
    size = len(power_cols)
    index_pairs = list(combinations_with_replacement(range(size), 2))
    dot_products = collect_aggregates(
        nodes,
        *(expr(f"sum({power_cols[i]} * {power_cols[j]})") for i, j in index_pairs),
    )
    gram = np.zeros((size, size))
    for (i, j), dot_product in zip(index_pairs, dot_products, strict=True):
        gram[i, j] = gram[j, i] = dot_product
    update_matrix = _residual_update_matrix(size)
    return np.linalg.lstsq(
        update_matrix.T @ gram @ update_matrix, -update_matrix.T @ gram[0], rcond=1e-14
    )[0]


def _evaluate_candidates(
    nodes: DataFrame, power_cols: list[str], candidate_weights: list[np.ndarray]
) -> list[_Estimate]:
    """Return the estimate for each candidate weight vector, computing all metrics in one pass."""

    def combine_powers(weights: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{float(weight)!r}D * {power_cols[i]}"
                for i, weight in enumerate(weights)
            )
        )

    update_matrix = _residual_update_matrix(len(power_cols))
    updates = [
        (
            col("x") + combine_powers(weights),
            col(power_cols[0]) + combine_powers(update_matrix @ weights),
        )
        for weights in candidate_weights
    ]
    candidate_metrics = collect_aggregates(
        nodes, *(struct(F.sum(F.abs(r)), F.max(F.abs(r)), F.sum(x)) for x, r in updates)
    )
    return [
        _Estimate(
            nodes.select("node", x.alias("x"), residual.alias("residual")), *metrics
        )
        for (x, residual), metrics in zip(updates, candidate_metrics, strict=True)
    ]
