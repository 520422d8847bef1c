"""Connected components of a graph of document ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.frames import Materializer
from tideload.operators.joins import salted_join

LINKS_PER_TASK = 1 << 20


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest reachable id. The document with that id is omitted.

    `edges` has the same columns, with `component_id < doc_id`. Each task first contracts a bounded partition of the
    edges into stars. Large-star and small-star steps (Kiveris et al., 2014) then merge stars across partitions in
    a logarithmic number of iterations. Each step is a min with map-side aggregation followed by a salted join, so
    no single task has to hold all the neighbours of a document.
    """
    edges = checkpoint(edges.select("doc_id", "component_id"))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    edges = checkpoint(
        edges.repartition(num_partitions).mapInArrow(
            _contract_local_components, "doc_id bigint, component_id bigint"
        )
    )
    while num_partitions > 1 and not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    ids, (src, dst) = np.unique(endpoints, return_inverse=True)
    root_ids = ids[local_connected_components(src, dst, len(ids))]
    yield pa.record_batch(
        {"doc_id": ids[root_ids < ids], "component_id": root_ids[root_ids < ids]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every document with an edge to a smaller id has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("doc_id", "component_id")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("component_id").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("doc_id", "component_id")
    joined = salted_join(edges, min_neighbours, ["component_id"], ["doc_id"], "left")
    return joined.select(
        "doc_id", F.coalesce("least", "component_id").alias("component_id")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each document and its smaller neighbours to the minimum id among them."""
    joined = salted_join(edges, _min_neighbours(edges), ["doc_id"], ["component_id"])
    src = F.when(F.col("component_id") == F.col("least"), F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return joined.select(
        src.alias("doc_id"), F.col("least").alias("component_id")
    ).distinct()


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the smallest vertex in its component."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (next_labels := labels[labels])).any():
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
