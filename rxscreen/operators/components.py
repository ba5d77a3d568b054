"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.operators.joins import join_lookup
from rxscreen.runtime import materialize

# Number of edges a task buffers in memory before contracting them.
EDGES_PER_CHUNK = 4_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns. The large-star and small-star steps of Kiveris et al.
    (2014) alternate until every component is a star. The number of steps is roughly logarithmic
    in the component size, regardless of its diameter. Between iterations, each task contracts
    its edges locally, so most components converge early. No step increases the edge count or
    collects all the neighbours of a node in one task.
    """
    src, dst = (F.col(name).cast("long") for name in edges.columns)
    links = _contract(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
    )
    while not _is_star_forest(links):
        links = _contract(_small_star(materialize(_large_star(links))))
    return links.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether each node points to a single root, and each root only to itself."""
    pointers = links.union(links.selectExpr("root", "root"))
    conflict_flags = pointers.groupBy("node").agg(
        F.expr("min(root) != max(root) AS torn")
    )
    return conflict_flags.filter("torn").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to the smallest node that its root points to, if there is one."""
    min_roots = links.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(links.withColumnRenamed("root", "via"), min_roots, ["via"])
    return joined.selectExpr("node", "coalesce(smallest, via) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and relink its other roots to that one."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_lookup(links, min_roots, ["node"], "inner")
    relinked = joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked.distinct()


def _contract(links: DataFrame) -> DataFrame:
    return materialize(links.mapInArrow(_contract_partition, "node long, root long"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _edges_to_stars(np.hstack(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _edges_to_stars(np.hstack(chunk))


def _edges_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x n array of edges into one star per connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_leaf], nodes[parent[is_leaf]]], names=["node", "root"]
    )
