"""Shortest and longest paths in graphs of arbitrary depth.

A graph is a DataFrame of `node`, `via`, `distance` and `origin`. A row with a non-null `via` is an edge from that
predecessor to `node`, weighted by `distance`. A row with a null `via` is a resolved path, where `distance` is
measured from the source node `origin`. Each node has at most one resolved path.

In each iteration a node extends the resolved paths of its predecessors. If a predecessor has only a few edges
left, the node also bypasses it (pointer jumping; Wyllie, 1979). A chain of n nodes therefore takes about log2(n)
iterations, even with several interconnected branches. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tideload.frames import materialize
from tideload.operators.joins import join_lookup

# Distances around a cycle double on every iteration, so cap them at a value larger than any real distance.
_INFINITE_DISTANCE = 1 << 61

# Nodes with a higher in-degree are not bypassed, since every successor would have to copy their edges.
MAX_JUMPED_LINKS = 4


class _IterationResult(NamedTuple):
    graph: DataFrame
    links: int
    improved_paths: int


def shortest_paths(graph: DataFrame) -> DataFrame:
    """Return the minimum `distance` and its `origin` for each reachable node. Ties go to the smallest origin."""
    state = _materialize_iteration(graph.withColumn("improved", F.col("via").isNull()))
    while state.links and state.improved_paths:
        state = _materialize_iteration(_jump(state.graph, F.min))
    return state.graph.where(F.col("via").isNull()).drop("via")


def longest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the maximum path `distance` for each node with an incoming edge; null on or downstream of a cycle."""
    graph = edges_df.withColumn("via", F.explode(F.array("via", F.lit(None))))
    graph = graph.groupBy("node", "via").agg(F.max("distance").alias("distance"))
    state = _materialize_iteration(
        graph.withColumns({"origin": F.lit(""), "improved": F.lit(False)})
    )
    prev_pending_count = None
    while (
        state.links
        and (pending_count := _count_pending_nodes(state.graph)) != prev_pending_count
    ):
        prev_pending_count = pending_count
        state = _materialize_iteration(_jump(state.graph, F.max))
    return state.graph.groupBy("node").agg(
        F.when(F.count("via") == 0, F.max("distance")).alias("distance")
    )


def _count_pending_nodes(graph: DataFrame) -> int:
    """Count nodes that still have edges. This decreases every iteration unless all are on or downstream of a cycle."""
    return graph.where(F.col("via").isNotNull()).select("node").distinct().count()


def _materialize_iteration(graph: DataFrame) -> _IterationResult:
    metrics = Observation()
    observed_df = graph.observe(
        metrics,
        F.count("via").alias("links"),
        F.count_if("improved").alias("improved_paths"),
    )
    return _IterationResult(
        materialize(
            observed_df.select(
                "node", "via", F.col("distance").cast("bigint"), "origin"
            )
        ),
        **metrics.get,
    )


def _jump(graph: DataFrame, best: Callable[[Column], Column]) -> DataFrame:
    is_edge = F.col("via").isNotNull()
    segment = F.struct("via", "distance", "origin")
    # Each task emits only a node's path and its first few edges, which is enough to detect that it exceeds the limit.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("via"))
    nodes = (
        graph.withColumn("place", row_number)
        .where(F.col("place") <= MAX_JUMPED_LINKS + 2)
        .groupBy("node")
    )
    nodes = nodes.agg(
        best(F.when(~is_edge, segment)).alias("path"),
        F.collect_list(F.when(is_edge, segment)).alias("links"),
    )

    def extend_segment(upstream: Column) -> Column:
        return upstream.withField(
            "distance",
            F.least(
                F.col("distance") + upstream["distance"], F.lit(_INFINITE_DISTANCE)
            ),
        )

    next_edges = F.when(F.size("links") > MAX_JUMPED_LINKS, F.array(segment)).otherwise(
        F.transform("links", extend_segment)
    )
    candidates_df = (
        join_lookup(
            graph.where(is_edge),
            nodes.withColumnRenamed("node", "via"),
            ["via"],
            ["node"],
        )
        .select(
            "node", F.inline(F.array_append(next_edges, extend_segment(F.col("path"))))
        )
        .withColumn("is_known", F.lit(False))
        .where(F.col("distance").isNotNull())
    )
    sort_key = F.struct("distance", "origin")
    return (
        candidates_df.unionByName(
            graph.where(~is_edge).withColumn("is_known", F.lit(True))
        )
        .groupBy("node", "via")
        .agg(
            best(sort_key).alias("best"),
            best(F.when(F.col("is_known"), sort_key)).alias("known"),
        )
        .select(
            "node",
            "via",
            "best.*",
            (~is_edge & ~F.col("best").eqNullSafe(F.col("known"))).alias("improved"),
        )
    )
