"""Link all 64-bit fingerprints within a given Hamming distance using vantage-point trees.

Each node splits fingerprints by their distance from its vantage point. By the triangle inequality,
a fingerprint at distance d can only have neighbors at d - reach to d + reach, where `reach` is the
search radius, so one branch can often be pruned. The top levels of a tree are built from a sample,
and their leaves define the shards. Each fingerprint is assigned to one home shard (as a resident)
and replicated to other shards that its search radius overlaps (as a visitor). Each task builds and
searches the subtrees for its shards.

Over all 64 bits, distances concentrate so tightly around 32 that a search radius of 4 prunes very
little. However, if the bits are split into three blocks, two fingerprints that differ in at most 4
bits differ in at most 1, 1 or 0 bits of the first, second or third block. Each block therefore
gets a tree with that smaller search radius, and together the trees cover every pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.texts import iter_runs
from starloom.operators.components import union_sets
from starloom.runtime import shuffle_partitions

BITS = 64
SHARD_SIZE = 500_000
# Lower bound on the shard size when shrinking shards to use all shuffle partitions.
MIN_SHARD_SIZE = 2_000
# Shard boundaries are fitted to a sample of at most SAMPLE_PER_SHARD * MAX_SHARDS fingerprints.
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 1 << 16
LEAF_SIZE = 64
# Candidate vantage points per metric at each node, and the sample size used to evaluate them.
NUM_VANTAGE_CANDIDATES = 6
NUM_PROBES = 128
# Maximum number of (query, node) pairs that a search processes at once.
VISIT_BATCH_SIZE = 1 << 14
# A shard's residents are queried in batches that start at this size and double each iteration.
INITIAL_BATCH_SIZE = 128
# A connected component is indexed separately if it exceeds this fraction of a shard's residents.
DENSE_COMPONENT_FRACTION = 0.125

# Batches of matching pairs, as parallel arrays of query indices and neighbor indices.
Matches = Iterator[tuple[np.ndarray, np.ndarray]]


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with search radius `reach`."""

    mask: int
    reach: int


def build_block_metrics(max_distance: int) -> list[HammingMetric]:
    """Build metrics on disjoint bits so any pair within `max_distance` matches on at least one."""
    num_blocks = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [HammingMetric(mask, 1) for mask in masks[:-1]] + [
        HammingMetric(masks[-1], max_distance % 2)
    ]


class VantageTree:
    """Vantage-point tree over distinct fingerprints.

    Supports searching for neighbors within both `max_distance` and the search radius of `block`.
    A node splits on all 64 bits when the block's bits cannot separate its fingerprints, as happens
    with near-duplicates.
    """

    def __init__(
        self,
        points: np.ndarray,
        block: HammingMetric,
        max_distance: int,
        leaf_size: int,
    ):
        metrics = [block, HammingMetric(2**BITS - 1, max_distance)]
        rng = np.random.default_rng(0)
        nodes = []
        leaves = []
        node_members = [np.arange(len(points))]
        for indices in node_members:
            if len(indices) <= leaf_size:
                nodes.append((0, 0, 0, 0, ~len(leaves)))
                leaves.append(np.resize(indices, leaf_size))
                continue
            probes = points[
                rng.choice(indices, min(NUM_PROBES, len(indices)), replace=False)
            ]
            vantage, metric, radius = _find_best_split(probes, metrics)
            inside = (
                np.bitwise_count((points[indices] ^ vantage) & metric.mask) <= radius
            )
            nodes.append(
                (vantage, metric.mask, metric.reach, radius, len(node_members))
            )
            node_members += [indices[inside], indices[~inside]]

        vantage, mask, *other_fields = zip(*nodes, strict=True)
        self.vantage, self.mask = np.array([vantage, mask], np.uint64)
        # `child` is the inner child's index (the outer is `child + 1`), or ~leaf_index for a leaf.
        self.reach, self.radius, self.child = np.array(other_fields)
        # Small leaves are padded by repeating their members so that all leaves fit in one matrix.
        self.leaves = np.array(leaves)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each query belongs to."""
        leaves = np.empty(len(queries), np.int64)
        for query_idx, leaf_idx in self.visits(queries, overlap=False):
            leaves[query_idx] = leaf_idx
        return leaves

    def visits(
        self,
        queries: np.ndarray,
        overlap: bool = True,
        searching: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) index pairs not pruned by the triangle inequality.

        Between batches, the caller can end a query's search by clearing its flag in `searching`.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_idx, node_idx = stack.pop()
            if searching is not None:
                query_idx, node_idx = (
                    query_idx[searching[query_idx]],
                    node_idx[searching[query_idx]],
                )
            if len(query_idx) > VISIT_BATCH_SIZE:
                stack += zip(
                    np.array_split(query_idx, 2),
                    np.array_split(node_idx, 2),
                    strict=True,
                )
                continue
            child = self.child[node_idx]
            is_leaf = child < 0
            if is_leaf.any():
                yield query_idx[is_leaf], ~child[is_leaf]
            if is_leaf.all():
                continue
            distance = np.bitwise_count(
                (queries[query_idx] ^ self.vantage[node_idx]) & self.mask[node_idx]
            )
            margin = distance - self.radius[node_idx]
            search_radius = self.reach[node_idx] * overlap
            inner = ~is_leaf & (margin <= search_radius)
            outer = ~is_leaf & (margin > -search_radius)
            stack.append(
                (
                    np.append(query_idx[inner], query_idx[outer]),
                    np.append(child[inner], child[outer] + 1),
                )
            )


def _find_best_split(
    probes: np.ndarray, metrics: Sequence[HammingMetric]
) -> tuple[np.uint64, HammingMetric, int]:
    """Return the vantage point, metric and radius with the best balance and pruning on `probes`."""
    candidates = probes[:NUM_VANTAGE_CANDIDATES]
    radii = np.arange(BITS + 1)
    row_offsets = np.arange(len(candidates))[:, None] * len(radii)
    costs = []
    for metric in metrics:
        distances = np.bitwise_count((candidates[:, None] ^ probes) & metric.mask)
        counts = np.bincount(
            (row_offsets + distances).ravel(), minlength=row_offsets.size * len(radii)
        )
        cdf = counts.reshape(len(candidates), -1).cumsum(axis=1) / len(probes)
        inner_visit_prob = cdf.take(radii + metric.reach, axis=1, mode="clip")
        outer_visit_prob = 1 - cdf.take(radii - metric.reach, axis=1, mode="clip")
        scan_fraction = cdf * inner_visit_prob + (1 - cdf) * outer_visit_prob
        costs.append(np.where(cdf < 1, scan_fraction + cdf**2 + (1 - cdf) ** 2, np.inf))
    metric, candidate_idx, radius = np.unravel_index(np.argmin(costs), np.shape(costs))
    return candidates[candidate_idx], metrics[metric], radius


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance`.

    The edges produce the same connected components as the full set of matching pairs. A pair is
    skipped only if it is already connected, and each task returns a spanning forest of the pairs
    it finds, so a dense component yields no more edges than the rows it contributed to the shuffle.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_rows = fingerprints.count()
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    min_shards = min(num_partitions, num_rows // MIN_SHARD_SIZE)
    num_shards = min(max(ceil(num_rows / shard_size), min_shards), MAX_SHARDS)
    sample = np.empty(0, np.uint64)
    if num_shards > 1:
        fraction = min(num_shards * SAMPLE_PER_SHARD / num_rows, 1.0)
        sample = _unsigned_fingerprints(fingerprints.sample(fraction, seed=0).toArrow())
    blocks = build_block_metrics(max_distance)
    routing_trees = [
        VantageTree(sample, block, max_distance, SAMPLE_PER_SHARD) for block in blocks
    ]
    return (
        fingerprints.mapInArrow(
            partial(_route_to_shards, routing_trees),
            "shard bigint, visitor boolean, fingerprint bigint",
        )
        .repartition(max(num_partitions, num_shards), "shard")
        .sortWithinPartitions("shard", "visitor", "fingerprint")
        .mapInArrow(partial(_search_shards, blocks, max_distance), "a bigint, b bigint")
    )


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _route_to_shards(
    tops: Sequence[VantageTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in map(_unsigned_fingerprints, batches):
        for tree_idx, tree in enumerate(tops):
            home_leaves = tree.home(points)
            for query_idx, leaf_idx in tree.visits(points):
                # Neighbors overlap each other's shards, so only one of them has to be replicated.
                should_emit = leaf_idx >= home_leaves[query_idx]
                query_idx = query_idx[should_emit]
                leaf_idx = leaf_idx[should_emit]
                yield pa.record_batch(
                    {
                        "shard": leaf_idx * len(tops) + tree_idx,
                        "visitor": leaf_idx > home_leaves[query_idx],
                        "fingerprint": points[query_idx].view(np.int64),
                    }
                )


def _search_shards(
    blocks: Sequence[HammingMetric],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield edges one shard at a time, indexing residents in memory and streaming visitors."""
    for shard_id, shard_chunks in groupby(_iter_shard_chunks(batches), itemgetter(0)):
        shard = None
        for is_visitor, chunks in groupby(shard_chunks, itemgetter(1)):
            if is_visitor:
                yield from (shard.link(points) for _, _, points in chunks)
            else:
                residents = np.concatenate([points for _, _, points in chunks])
                shard = _Shard(residents, blocks[shard_id % len(blocks)], max_distance)
        yield shard.forest()


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_visitor = batch["visitor"].to_numpy(zero_copy_only=False)
        for start, stop in iter_runs(2 * shard_ids + is_visitor):
            yield shard_ids[start], is_visitor[start], _unsigned_fingerprints(batch)[
                start:stop
            ]


class _Index:
    """Search index over a subset of a shard's residents, identified by their index in the shard."""

    def __init__(
        self,
        residents: np.ndarray,
        indices: np.ndarray,
        block: HammingMetric,
        max_distance: int,
    ):
        self.tree = VantageTree(residents[indices], block, max_distance, LEAF_SIZE)
        self.numbers = indices[self.tree.leaves]
        self.points = residents[self.numbers]
        self.max_distance = max_distance

    def matches(self, queries: np.ndarray, any_one: bool = False) -> Matches:
        """Yield batches of (query, resident) index pairs within `max_distance`.

        If `any_one` is set, stop searching for a query once it has at least one match.
        """
        searching = np.ones(len(queries), bool) if any_one else None
        for query_idx, leaf_idx in self.tree.visits(queries, searching=searching):
            distances = np.bitwise_count(
                self.points[leaf_idx] ^ queries[query_idx, None]
            )
            pair_idx, leaf_offset = np.nonzero(distances <= self.max_distance)
            if any_one:
                searching[query_idx[pair_idx]] = False
            yield query_idx[pair_idx], self.numbers[leaf_idx[pair_idx], leaf_offset]


class _Shard:
    """A shard's resident fingerprints and their connected components.

    The triangle inequality prunes little among near-duplicates, so finding all their pairs would
    take quadratic time. Residents already in the largest component (`crowd`) are not queried,
    because any missing edge has an endpoint outside it (Sutton, Ben-Nun and Barak, 2018).
    Likewise, a visitor needs only one match in that component.
    """

    def __init__(self, residents: np.ndarray, block: HammingMetric, max_distance: int):
        self.residents = residents
        self.root = np.arange(len(residents))
        self.crowd, self.others = None, _Index(
            residents, self.root, block, max_distance
        )
        representative = self._connect_residents()
        in_largest = self.root == self.root[representative]
        # Leave the representative in `others` so that index is never empty.
        in_largest[representative] = False
        if in_largest.mean() > DENSE_COMPONENT_FRACTION:
            self.crowd = _Index(
                residents, np.flatnonzero(in_largest), block, max_distance
            )
            self.others = _Index(
                residents, np.flatnonzero(~in_largest), block, max_distance
            )

    def link(self, visitors: np.ndarray) -> pa.RecordBatch:
        """Union each visitor's neighbors and return an edge from the visitor to one of them."""
        dense_matches = self.crowd.matches(visitors, any_one=True) if self.crowd else ()
        neighbor_idx = self._connect(
            len(visitors), chain(dense_matches, self.others.matches(visitors))
        )
        return _build_edge_batch(
            visitors[neighbor_idx >= 0], self.residents[neighbor_idx[neighbor_idx >= 0]]
        )

    def forest(self) -> pa.RecordBatch:
        return _build_edge_batch(self.residents, self.residents[self.root])

    def _connect_residents(self) -> int:
        """Compute the residents' connected components.

        Return the index of a representative of the largest component found by the first batch.
        """
        pending = np.random.default_rng(0).permutation(len(self.residents))
        representative = None
        batch_size = INITIAL_BATCH_SIZE
        while len(pending):
            batch = self.residents[pending[:batch_size]]
            pending = pending[batch_size:]
            self._connect(len(batch), self.others.matches(batch))
            if representative is None:
                representative = np.bincount(self.root).argmax()
            pending = pending[self.root[pending] != self.root[representative]]
            batch_size = 2 * batch_size
        return representative

    def _connect(self, num_queries: int, matches: Matches) -> np.ndarray:
        """Union residents matching the same query. Return one resident index per query, or -1."""
        neighbor_idx = np.full(num_queries, -1)
        for query_idx, resident_idx in matches:
            unmatched = neighbor_idx[query_idx] < 0
            neighbor_idx[query_idx[unmatched]] = resident_idx[unmatched]
            self.root = union_sets(self.root, neighbor_idx[query_idx], resident_idx)
        return neighbor_idx


def _build_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)}
    )
