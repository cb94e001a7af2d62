"""Community detection on a weighted graph using a parallel variant of the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Each connected
component (``network``) is optimized using its own total weight and modularity, so its communities
are independent of the rest of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions.emotion import sum_columns
from moodwire.operators import graphs, joins

# A level ends when a sweep's modularity gain is below this. Its communities are then aggregated.
_MIN_SWEEP_GAIN = 0.005


def detect_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each linked ``node`` with its ``community``, labelled with a node ID from the graph.

    ``links`` has two node columns and a positive integer weight. At each level, nodes move to the
    neighbouring community with the largest modularity gain, and each community becomes a node of
    the next level, until modularity converges. A higher ``resolution`` gives smaller communities.
    """
    edge_store, membership_store, node_store = (
        workspace.IterationStore() for _ in range(3)
    )
    with workspace.temporary_table(links.toDF("a", "b", "weight")) as links:
        components = graphs.connected_components(links).toDF("node", "network")
        edges = _with_self_loops(graphs.symmetrize_edges(links))
        edges = edge_store.save(joins.lookup_join(edges, components, ["node"]))
    memberships = None
    while True:
        nodes = node_store.save(_init_singleton_communities(edges))
        join = joins.choose_join(nodes)
        assignments = _optimize_modularity(
            edges, nodes, resolution, join, node_store
        ).select("node", "community")
        memberships = membership_store.save(
            assignments
            if memberships is None
            else _relabel_nodes(memberships, "community", assignments, join)
        )
        if assignments.filter("node != community").isEmpty():
            return memberships
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", assignments, join),
            "neighbour",
            assignments,
            join,
        )
        edges = edge_store.save(
            relabelled.groupBy("network", "node", "neighbour").agg(
                *sum_columns("weight")
            )
        )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add zero-weight self-loops so each node's current community is always a candidate."""
    return edges.union(edges.select("node", "node", F.lit(0)).distinct())


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("network", "node").agg(F.sum("weight").alias("degree"))
    totals = edges.groupBy("network").agg(F.sum("weight").alias("total"))
    initial_state = {
        "community": F.col("node"),
        "trial": F.col("node"),
        "merit": -F.col("total"),
    }
    return joins.lookup_join(degrees, totals, ["network"]).withColumns(initial_state)


def _optimize_modularity(
    edges: DataFrame,
    nodes: DataFrame,
    resolution: float,
    join: joins.Join,
    store: workspace.IterationStore,
) -> DataFrame:
    """Run sweeps until all components converge. ``merit`` is modularity times component weight.

    Simultaneous moves can reduce modularity, so they are staged in ``trial``. A component accepts
    them as its ``community`` assignment only if the next sweep confirms an improvement.
    """
    gain = F.col("trial_merit") - F.col("merit")
    best_community = F.when(gain > 0, F.col("trial")).otherwise(F.col("community"))
    should_continue = gain >= _MIN_SWEEP_GAIN * F.col("total")
    updates = {
        "community": best_community,
        "trial": F.when(should_continue, F.col("choice")).otherwise(best_community),
        "merit": F.greatest("merit", "trial_merit"),
    }
    while True:
        with workspace.temporary_table(
            _sweep(edges, nodes, resolution, join)
        ) as sweep_result:
            trial_scores = sweep_result.groupBy("network").agg(
                F.sum("own_merit").alias("trial_merit")
            )
            updated_nodes = join(sweep_result, trial_scores, ["network"]).withColumns(
                updates
            )
            nodes = store.save(updated_nodes.select(nodes.columns))
        if nodes.filter("trial != community").isEmpty():
            return nodes


def _sweep(
    edges: DataFrame, nodes: DataFrame, resolution: float, join: joins.Join
) -> DataFrame:
    """Add each node's modularity contribution under ``trial`` and its next community, ``choice``.

    Nodes move in parallel, but only to higher-volume communities, which prevents pairwise swaps.
    """
    volumes = nodes.groupBy("trial").agg(F.sum("degree").alias("volume"))
    assigned_nodes = join(nodes, volumes, ["trial"]).withColumn(
        "home", F.struct("volume", "trial")
    )
    targets = assigned_nodes.select(
        F.col("node").alias("neighbour"), F.col("home").alias("target")
    )
    non_loop_weight = F.when(
        F.col("node") != F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    candidates = (
        join(edges, targets, ["neighbour"])
        .groupBy("node", "target")
        .agg(F.sum(non_loop_weight).alias("attachment"))
    )
    degree = F.col("degree")
    current = F.col("home")
    target = F.col("target")
    volume_without_node = target["volume"] - F.when(
        target == current, degree
    ).otherwise(0)
    gain = F.col("attachment") - resolution * degree * (
        volume_without_node / F.col("total")
    )
    next_community = F.greatest(F.max_by(target, F.struct(gain, target)), current)[
        "trial"
    ]
    # Cast to an integer so the sum is deterministic regardless of aggregation order.
    contribution = F.max(F.when(target == current, gain.cast("bigint")))
    return (
        join(candidates, assigned_nodes, ["node"])
        .groupBy(*nodes.columns, "home")
        .agg(next_community.alias("choice"), contribution.alias("own_merit"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, assignments: DataFrame, join: joins.Join
) -> DataFrame:
    """Replace the node IDs in ``column`` with their community IDs."""
    joined = join(df, assignments.toDF(column, "_merged"), [column])
    return joined.withColumn(column, F.col("_merged")).select(*df.columns)
