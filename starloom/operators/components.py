"""Connected components by iterative graph contraction.

In each pass, every task contracts its partition's edges in bounded chunks. A node seen by several
tasks then has several roots, and the edges between those roots form the next, smaller graph. A
high-degree node is thus reduced to one row per task before any shuffle. A path shrinks by a
constant factor per pass, so the number of passes is logarithmic in its length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.operators.skew import skew_join
from starloom.runtime import checkpoint

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the two bigint columns of `edges` with its `component`'s smallest node."""
    contract = partial(_contract_partition, limit=edges_per_task)
    edges = edges.toDF("a", "b")
    root_mappings = []
    while True:
        # Sorting also ensures that a retried task contracts the same chunks as before.
        roots = checkpoint(
            edges.sortWithinPartitions(_neighbour_order(len(root_mappings)))
            .mapInArrow(contract, "node bigint, root bigint")
            .groupBy("node")
            .agg(expr("min(root) AS root"), expr("collect_set(root) AS roots"))
        )
        root_mappings.append(roots.select("node", "root"))
        edges = (
            roots.selectExpr("root AS a", "explode(roots) AS b")
            .filter("a <> b")
            .distinct()
        )
        num_edges = edges.count()
        if not num_edges:
            break
        # Range partitioning, unlike hash partitioning, can split a high-degree node's edges.
        num_partitions = ceil(num_edges / edges_per_task)
        edges = edges.repartitionByRange(
            num_partitions, *_neighbour_order(len(root_mappings))
        )

    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        relabelled = skew_join(mapping, labels.toDF("root", "final"), "root")
        labels = checkpoint(relabelled.selectExpr("node", "nvl(final, root) AS root"))
    return labels.toDF("node", "component")


def _neighbour_order(seed: int) -> list[Column]:
    """Return sort keys that cluster edges by one endpoint, chosen pseudo-randomly in each pass."""
    endpoint_hashes = f"xxhash64(a, {seed}), xxhash64(b, {seed})"
    return [expr(f"least({endpoint_hashes})"), expr(f"greatest({endpoint_hashes})")]


def _contract_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= limit:
            yield _contract(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to its smallest reachable node within one chunk of edges."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = union_sets(np.arange(len(nodes)), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets and return updated `roots`, mapping each item to its set's minimum."""
    left, right = roots[left], roots[right]
    while (disjoint := left != right).any():
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
