"""Graph traversal and connected components at any depth, in a number of iterations logarithmic in that depth.

Each iteration runs a few equi-joins over at most one row per node or edge, and is materialized to shared storage.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from gatetally.operators.joins import null_safe_join, salted_left_join
from gatetally.storage.scratch import materialize, materialize_with_metrics


def find_terminal_nodes(edges: DataFrame, payload: Column) -> DataFrame:
    """Find the terminal node reached from each ``node`` by following ``next``, which is another node or null.

    Returns ``node``, ``end``, the number of ``hops``, and the terminal node's ``payload`` as ``about``. Nodes that lead
    into a cycle have no terminal node and are excluded. The join is salted, as many paths may converge on one node.
    """
    is_terminal = isnull("next")
    paths = edges.select(
        "node",
        coalesce("next", "node"),
        (~is_terminal).cast("long"),
        is_terminal,
        payload,
    )
    paths = paths.toDF("node", "end", "hops", "arrived", "about")
    resolved = paths.filter("arrived")
    pending = paths.filter("NOT arrived")
    prev_pending_count = None
    while True:
        successors = resolved.unionByName(pending).select(
            col("node").alias("end"), struct("*").alias("onward")
        )
        pending = salted_left_join(
            pending, successors, ["end"], "found", "end", "node"
        ).selectExpr(
            "node",
            "onward.end",
            "hops + onward.hops AS hops",
            "onward.arrived",
            "onward.about",
        )
        updated, metrics = materialize_with_metrics(
            pending, "walks", walking=expr("count_if(NOT arrived)")
        )
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        # A path has a node at every distance from its end, so if an iteration resolves nothing, only cycles remain.
        if metrics["walking"] in (0, prev_pending_count):
            return resolved.drop("arrived")
        prev_pending_count = metrics["walking"]


def upstream_sums(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all nodes that reach it by following ``next``.

    Uses pointer jumping: in each iteration a node propagates its sums to its target, then doubles its pointer distance.
    Ancestor-descendant pairs are never enumerated. All nodes in a cycle get the total of everything that reaches it.
    """
    state = edges.select(
        "node",
        "next",
        col("node").alias("lowest"),
        struct(*measures).alias("own"),
        *measures,
    )
    resolved_dfs, prev_receiver_count = [], None
    while True:
        state, metrics = materialize_with_metrics(
            _pointer_jump_step(state, measures),
            "upstream-sums",
            receivers=count_if("received"),
            relabelled=expr("count_if(received AND relabelled)"),
        )
        # A node that received no sums is final. If it also has no pointer, exclude it from later iterations.
        resolved_dfs.append(state.filter("NOT received AND next IS NULL"))
        state = state.filter("received OR next IS NOT NULL")
        # Only cycle nodes receive sums indefinitely; their minimum label converges once it has traversed the cycle.
        if (
            metrics["receivers"] in (0, prev_receiver_count)
            and metrics["relabelled"] == 0
        ):
            break
        prev_receiver_count = metrics["receivers"]

    cycle_labels = state.filter("received").select(
        col("node").alias("next"), col("lowest").alias("ring")
    )
    totals = struct(*[F.sum(col("own")[name]).alias(name) for name in measures]).alias(
        "ring_total"
    )
    cycle_totals = state.join(cycle_labels, "next").groupBy("ring").agg(totals)
    cycle_nodes = null_safe_join(cycle_labels, cycle_totals, ["ring"]).select(
        col("next").alias("node"), "ring_total.*"
    )
    non_cycle_nodes = reduce(
        DataFrame.unionByName, resolved_dfs, state.filter("NOT received")
    )
    return non_cycle_nodes.select("node", *measures).unionByName(cycle_nodes)


def _pointer_jump_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Double the distance covered by each node's sums, pointer and ``lowest`` label (the minimum node on its path)."""
    sums = struct(*[F.sum(name).alias(name) for name in measures]).alias("handed")
    incoming_sums = (
        state.filter(isnotnull("next")).groupBy(col("next").alias("node")).agg(sums)
    )
    # A node without a pointer joins to itself, which is a no-op and avoids skew on a null join key.
    successors = state.select(
        col("node").alias("target"), struct("next", "lowest").alias("ahead")
    )
    with_incoming = state.join(incoming_sums, "node", "left")
    joined = with_incoming.withColumn("target", coalesce("next", "node")).join(
        successors, "target"
    )
    return joined.selectExpr(
        "node",
        "ahead.next",
        "least(lowest, ahead.lowest) AS lowest",
        "own",
        *[f"{name} + coalesce(handed.{name}, 0) AS {name}" for name in measures],
        "handed IS NOT NULL AS received",
        "ahead.lowest < lowest AS relabelled",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, given edges ``(high, low)`` with ``high > low``.

    Returns ``node`` and ``component``, omitting each component's smallest node. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with minima computed
    by aggregation, so that no task needs the whole neighbourhood of a high-degree node.
    """
    edges = materialize(edges.select("high", "low").distinct(), "edges")
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), "edges", moved=count_if("moved")
        )
        if metrics["moved"] == 0:
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_min_neighbour = col("low") == col("smallest")
    rewired = null_safe_join(edges, min_neighbours, ["high"]).select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
