"""Iterative graph algorithms on DataFrames.

*Links* are undirected edges: the first two columns are distinct nodes, and each pair is unique.
Lineage is truncated by writing to the shared directory, and ``joins`` handles skew from hub nodes.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.operators import joins

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 50


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each link into two directed ``node``, ``neighbour`` edges, keeping other columns."""
    src, dst, *extra_columns = links.columns
    directions = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in ((src, dst), (dst, src))
    ]
    return links.select(F.inline(F.array(*directions)), *extra_columns)


def connected_components(links: DataFrame, join: joins.Join | None = None) -> DataFrame:
    """Return each linked ``node`` with its ``component``, the component's minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains converge in a logarithmic number of iterations, and
    the edge count never grows. If ``join`` is omitted, the strategy is chosen by graph size.
    """
    store = workspace.IterationStore()
    endpoints = links.columns[:2]
    edges = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    join = join or joins.choose_join(symmetrize_edges(edges))
    while True:
        edges = store.save(_small_star(_large_star(edges, join), join))
        if _is_star_forest(edges):
            centres = edges.select("neighbour", "neighbour").distinct()
            return edges.union(centres).toDF("node", "component")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its neighbour count (``neighbours``) and PageRank (``rank``).

    The third column of ``links`` is the weight. Every rank is within the relative ``tolerance`` of
    the exact solution.
    """
    edges = workspace.materialize(
        symmetrize_edges(links.toDF("one", "other", "weight"))
    )
    nodes = workspace.checkpoint(
        edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("degree")
        )
    )
    node_count, mean_degree = nodes.agg(F.count("*"), F.avg("degree")).first()
    # Ranks are scaled to a mean of 1 while iterating, which makes the base rank a constant.
    base_rank = 1 - damping
    initial_rank = base_rank + damping * F.col("degree") / mean_degree
    state = nodes.withColumn("next_rank", initial_rank)
    steps = [_page_rank_step(damping, size) for size in _chebyshev_step_sizes(damping)]
    # Zero-weight self-loops propagate each node's own state, so each step needs only one join.
    self_loops = nodes.select("node", "node", F.lit(0))
    with joins.repeated_join(edges.union(self_loops), ["node"], state) as join_edges:
        for _ in range(_MAX_CYCLES):
            for step in steps:
                state = step(join_edges(state))
            state = workspace.checkpoint(state)
            # Ranks are non-negative linear combinations of the base ranks, so bounding residuals
            # by a fraction of the base rank bounds each rank's relative error by that fraction.
            if state.filter(F.abs("residual") > tolerance * base_rank).isEmpty():
                rank = F.col("rank") / node_count
                return state.select("node", "neighbours", rank.alias("rank"))
    raise RuntimeError(f"PageRank did not reach the tolerance {tolerance}")


def roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a parent.

    ``parents`` has one (node, parent) row per child node. Nodes that lead into a cycle are
    excluded. Uses pointer jumping, which doubles the distance covered on each iteration.
    """
    store = workspace.IterationStore()
    pointers = store.save(
        parents.toDF("node", "root").withColumns(
            {"depth": F.lit(1), "arrived": F.lit(False)}
        )
    )
    join = joins.choose_join(pointers)
    unresolved_count = pointers.count()
    while unresolved_count:
        next_pointers = pointers.toDF("root", "next_root", "next_depth", "next_arrived")
        updated_pointers = join(
            pointers.filter("NOT arrived"), next_pointers, ["root"], "left"
        ).select(
            "node",
            F.coalesce("next_root", "root"),
            F.col("depth") + F.zeroifnull("next_depth"),
            F.coalesce("next_arrived", F.lit(True)),
        )
        pointers = store.save(pointers.filter("arrived").union(updated_pointers))
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT arrived").count()
        if unresolved_count == previous_count:
            break
    return pointers.filter("arrived").drop("arrived")


def _large_star(edges: DataFrame, join: joins.Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "lowest")
    )
    relinked = join(edges, min_neighbours, ["neighbour"], "left")
    return relinked.select("node", F.coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame, join: joins.Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    node_on_min_edge = F.when(F.col("neighbour") == F.col("lowest"), F.col("node"))
    relinked = join(edges, min_neighbours, ["node"]).select(
        F.coalesce(node_on_min_edge, "neighbour"), "lowest"
    )
    return relinked.toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("lowest"))
        .filter("links > 1 AND lowest < node")
        .isEmpty()
    )


def _page_rank_step(
    damping: float, step_size: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a step that aggregates edges with source node state into new destination node state.

    ``residual`` is the change a PageRank update would make; ``next_rank`` applies it, scaled.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    neighbours, degree, rank = (
        F.max(F.when(is_self_loop, F.col(name)))
        for name in ("neighbours", "degree", "next_rank")
    )
    residual = (
        (1 - damping) + damping * F.expr("sum(next_rank * weight / degree)") - rank
    )
    dst = F.col("neighbour").alias("node")
    state_columns = [
        neighbours.alias("neighbours"),
        degree.alias("degree"),
        rank.alias("rank"),
        residual.alias("residual"),
        (rank + step_size * residual).alias("next_rank"),
    ]
    return lambda edges: edges.groupBy(dst).agg(*state_columns)


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return Chebyshev step sizes, which converge over three times as fast as power iteration.

    They apply because an undirected graph has real eigenvalues, all within ``damping`` of zero.
    """
    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE for step in range(_STEPS_PER_CYCLE)
    )
    return [1 / (1 - damping * math.cos(angle)) for angle in angles]
