import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from starloom.llm import jobs
from starloom.llm.corpus import read_documents
from starloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from starloom.llm.vantage import (
    LEAF_SIZE,
    VantageTree,
    _Shard,
    build_block_metrics,
    find_hamming_edges,
)
from starloom.runtime import create_small_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(points, max_distance):
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(zip(*np.nonzero(np.triu(is_close, 1)), strict=True))


def reference_connected_components(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [min(components[node]) for node in range(num_nodes)]


def scattered_fingerprints():
    """Generate fingerprint chains (up to six bits per step), with a third in one dense cluster."""
    rng = random.Random(0)

    def random_mask(max_bits, positions=range(64)):
        return sum(1 << bit for bit in rng.sample(positions, rng.randint(1, max_bits)))

    points = [rng.getrandbits(64) for _ in range(800)]
    for _ in range(1600):
        points.append(rng.choice(points) ^ random_mask(6))
    points += [points[0] ^ random_mask(7, range(0, 64, 3)) for _ in range(1300)]
    return np.unique(np.array(points, np.uint64))


def near_duplicate_fingerprints(num_copies, noise):
    """Simulate shuffled fingerprints of edited copies of a text, where low-margin bits may flip."""
    rng = np.random.default_rng(0)
    votes = rng.normal(size=64) + noise * rng.normal(size=(num_copies, 64))
    return rng.permutation(np.unique(np.packbits(votes > 0).view(np.uint64)))


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_block_trees_jointly_cover_all_close_pairs(distance):
    points, covered = scattered_fingerprints(), set()
    expected = close_pairs(points, distance)
    for block in build_block_metrics(distance):
        tree = VantageTree(points, block, distance, leaf_size=16)
        visited = np.zeros((len(points), len(tree.leaves)), bool)
        for query, leaf in tree.visits(points):
            visited[query, leaf] = True
        leaf_ids = tree.home(points)
        covered |= {
            (a, b)
            for a, b in expected
            if visited[a, leaf_ids[b]] and visited[b, leaf_ids[a]]
        }
    assert covered == expected != set()


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(points, build_block_metrics(4)[0], 4, leaf_size=32)
    num_visits = sum(len(query) for query, _ in tree.visits(points))
    assert num_visits < 0.05 * len(points) * len(tree.leaves)


def test_sharded_search_matches_all_pairs_components_with_fewer_edges(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    points = scattered_fingerprints()
    signed_points = points.view(np.int64).tolist()
    df = create_small_df(spark, zip(signed_points), "fingerprint bigint")
    point_index = {point: i for i, point in enumerate(signed_points)}
    edges = [
        (point_index[a], point_index[b])
        for a, b in find_hamming_edges(df, 4, shard_size=200).collect()
    ]
    pairs = close_pairs(points, 4)
    assert reference_connected_components(
        len(points), edges
    ) == reference_connected_components(len(points), pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("noise", [0.3, 0.5])
def test_dense_cluster_spanning_shards_stays_connected_to_border_points(spark, noise):
    points = near_duplicate_fingerprints(4000, noise)
    signed_points = points.view(np.int64).tolist()
    df = create_small_df(spark, zip(signed_points), "fingerprint bigint")
    point_index = {point: i for i, point in enumerate(signed_points)}
    edges = [
        (point_index[a], point_index[b])
        for a, b in find_hamming_edges(df, 4, shard_size=1000).collect()
    ]
    expected = reference_connected_components(len(points), close_pairs(points, 4))
    assert (
        reference_connected_components(len(points), edges) == expected
        and len(set(expected)) > 1
    )


def test_dense_cluster_is_linked_without_exhaustive_search(monkeypatch):
    points = near_duplicate_fingerprints(100_000, 0.2)
    block = build_block_metrics(4)[0]
    indexed_points, query_points = np.array_split(points, 2)
    full_search = VantageTree(indexed_points, block, 4, LEAF_SIZE).visits(points)
    baseline_count = sum(len(query) for query, _ in full_search)
    visit_counts = []
    original_visits = VantageTree.visits

    def record_visits(*args, **kwargs):
        for query, leaf in original_visits(*args, **kwargs):
            visit_counts.append(len(query))
            yield query, leaf

    monkeypatch.setattr(VantageTree, "visits", record_visits)
    assert _Shard(indexed_points, block, 4).link(query_points).num_rows > 0.95 * len(
        query_points
    )
    assert sum(visit_counts) < baseline_count / 8


def test_near_duplicates_job_matches_brute_force(spark, medium_data):
    docs = sorted(read_documents(spark, medium_data).select("doc_id", "text").collect())
    points = np.array([reference_simhash(text) for _, text in docs], np.uint64)
    roots = reference_connected_components(len(docs), close_pairs(points, 4))
    assert [
        row[:3] for row in sorted(jobs.near_duplicates(spark, medium_data).collect())
    ] == [
        (doc.doc_id, f"{point:016x}", docs[root].doc_id)
        for doc, point, root in zip(docs, points, roots, strict=True)
    ]


def test_edge_case_fingerprints_match_reference_and_blank_texts_form_one_group(spark):
    rows = [(1, "Two  WORDS"), (2, "two\nwords "), (3, "É"), (4, "é")]
    groups = find_near_duplicate_groups(edge_case_documents(spark, rows)).collect()
    assert Counter(
        (g.doc_key.doc_id, g.fingerprint % 2**64) for g in groups
    ) == Counter((row[0], reference_simhash(row[1])) for row in EDGE_CASE_ROWS + rows)
    assert [g.first.doc_id for g in groups if g.fingerprint == 0] == [-(2**63)] * 4
    canonical_ids = {g.doc_key.doc_id: g.first.doc_id for g in groups if g.fingerprint}
    assert [canonical_ids[doc_id] for doc_id in (1, 2, 3, 4, None)] == [
        1,
        1,
        3,
        4,
        None,
    ]


def test_keeps_one_row_per_group_when_most_rows_are_duplicates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(77, 3000)
    duplicates = [
        (doc_id, text if doc_id % 4 else f"{text} {doc_id}") for doc_id in range(10, 70)
    ]
    docs = edge_case_documents(spark, duplicates)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(deduped_df).partition("Join")[0]
    assert Counter(
        row.doc_id for row in deduped_df.select("doc_id").collect()
    ) == Counter([-(2**63), 10, 9002, 9003, 9004, 9005, 9006, 9006, None])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
