"""Distributed connected components that never collect the whole edge table in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from secondbite.cluster import checkpoint
from secondbite.llm.buffers import rebatch_by_key
from secondbite.operators.skew import lookup_join

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 500_000


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges. Each label is the smallest node of its component."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_spanning_stars(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce edges to a spanning forest that links each node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        merge_component_labels(np.arange(len(nodes)), *np.split(node_indices, 2))
    ]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the components of (``node``, ``root``) edges, returning one row per non-root node.

    In the result, ``root`` is the component's smallest node. Iterations alternate the large-star
    step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with a per-task
    contraction that includes their small-star step, so a chain of n nodes takes about log n
    iterations.
    """

    def combine_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            star_batch for batch in batches for star_batch in _build_star_batches(batch)
        )

    # Combine map-side first, so a high-degree node does not shuffle all its edges to one task.
    stars = _contract_edges(
        checkpoint(edges.select("node", "root")).mapInArrow(combine_edges, EDGE_SCHEMA)
    )
    while not _is_star_forest(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_parents = lookup_join(stars, parents, "root", "left")
        stars = _contract_edges(
            with_parents.select("node", coalesce("above", "root").alias("root"))
        )
    return stars


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value: Column | str
) -> DataFrame:
    """Add the per-component ``minimum`` of ``value`` to ``nodes`` (one row per ``node``)."""
    with_roots = lookup_join(nodes, connected_components(edges), "node", "left")
    with_roots = checkpoint(with_roots.withColumn("root", coalesce("root", "node")))
    minima = with_roots.groupBy("root").agg(
        F.min(value).alias("minimum"), count("*").alias("size")
    )
    joined = lookup_join(
        with_roots, minima.filter("size > 1").drop("size"), "root", "left"
    )
    return checkpoint(
        joined.withColumn("minimum", coalesce("minimum", value)).drop("root")
    )


def _build_star_batches(edges: pa.Table | pa.RecordBatch) -> list[pa.RecordBatch]:
    return build_spanning_stars(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    ).to_batches()


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
            yield from _build_star_batches(table)

    edges_by_node = edges.repartition("node").sortWithinPartitions("node")
    return checkpoint(edges_by_node.mapInArrow(contract_partition, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return node_stats.filter("has_root = 1 AND uses > 1").count() == 0
