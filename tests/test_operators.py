"""Test distributed algorithms against brute force, with limits low enough to cover every path."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import desc

from starloom.model import PRODUCT_HISTORY
from starloom.operators.components import connected_components
from starloom.operators.intervals import get_versions_as_of, join_as_of
from starloom.operators.numbering import with_running_sum
from starloom.operators.similarity import find_similar_sets
from starloom.operators.skew import hot_values, with_group_aggregates
from starloom.runtime import create_small_df
from tests.builders import day, make_df
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_running_sums_continue_across_range_partitions(spark, chance):
    rows = [
        (id, Decimal(chance.choice([0, 0, 0, -5, id, 10**20])) / 4) for id in range(500)
    ]
    df = create_small_df(spark, rows, "id int, value decimal(38,2)")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = accumulate(value for _, value in sorted_rows)
    expected = [
        (*row, n, total)
        for n, (row, total) in enumerate(zip(sorted_rows, sums), start=1)
    ]
    assert_rows(with_running_sum(df, [desc("value"), "id"], "value"), expected)


def test_hot_key_threshold_decreases_with_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        "starloom.operators.skew.shuffle_partitions", lambda spark: 50_000
    )
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id < 5 THEN 0 WHEN id > 99 THEN id END key"
    )
    assert hot_values(df, "key") == [0]


def test_group_aggregates_keep_hot_key_spread_across_partitions(spark):
    rows = [
        (id, "hot" if id % 3 == 0 else None if id == 1 else str(id // 4))
        for id in range(900)
    ]
    df = create_small_df(spark, rows, "id int, key string")
    assert hot_values(df, "key") == ["hot"]
    assert hot_values(df, "nullif(key, 'hot')") == []

    result_df = with_group_aggregates(df, ["key"], {"size": "count(*)"})
    group_sizes = Counter(key for _, key in rows)
    assert_rows(result_df, [(id, key, group_sizes[key]) for id, key in rows if key])
    key_partitions = collect_rows(result_df.selectExpr("key", "spark_partition_id()"))
    assert sum(key == "hot" for key, _ in key_partitions) > 1


def test_connected_components_of_long_chains_stars_and_self_loops(spark, chance):
    ids = chance.sample(range(-(2**40), 2**40), 900)
    chain = ids[:500]
    star = ids[500:800]
    triple_nodes = ids[800:899]
    loop_node = ids[899]
    components = [
        chain,
        star,
        *(triple_nodes[i : i + 3] for i in range(0, 99, 3)),
        [loop_node],
    ]
    edges = [
        edge
        for component in components
        if component is not star
        for edge in pairwise(component)
    ]
    edges += [(star[0], node) for node in star] + [(loop_node, loop_node)] + edges[:50]
    chance.shuffle(edges)
    edges_df = create_small_df(spark, edges, "a bigint, b bigint").repartition(9)
    result_df = connected_components(edges_df, edges_per_task=100)
    assert_rows(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_small_df(spark, rows, "basket bigint, item bigint")


def reference_frequent_itemsets(baskets, size, min_support):
    counts = Counter(
        items for basket in baskets for items in combinations(sorted(basket), size)
    )
    return {items: count for items, count in counts.items() if count >= min_support}


@pytest.mark.parametrize("max_block_size", [3, 1000])
def test_block_splitting_preserves_all_similar_pairs(spark, chance, max_block_size):
    sets = [
        set(chance.sample("abcdefghijklmn", chance.randint(1, 12))) for _ in range(150)
    ]
    threshold = Fraction(7, 10)
    expected = [
        (id_a, id_b, len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    df = create_small_df(
        spark, enumerate(map(list, [*sets, []])), "id bigint, tokens array<string>"
    )
    assert_rows(find_similar_sets(df, threshold, max_block_size), expected)


@pytest.fixture
def versions(chance):
    """Build SCD2 rows with gaps, overlaps, multiple open versions, empty intervals and far-future ends."""
    rows = []
    for product_id in range(4):
        for start in chance.sample(range(-60, 120), 3 + 12 * product_id):
            end = chance.choice(
                [day(start + n) for n in (-1, 0, 1, 2, 5, 45)] * 3 + [None]
            )
            rows.append((len(rows), product_id, None, None, None, day(start), end))
    return [*rows, (len(rows), 1, None, None, None, day(100), datetime(9999, 12, 31))]


def find_version_as_of(versions, product_id, as_of):
    keys_by_start = {}
    for key, id, *_, start, end in versions:
        if (
            id == product_id
            and as_of
            and start <= as_of
            and (end is None or as_of < end)
        ):
            keys_by_start[start] = key
    return keys_by_start[max(keys_by_start)] if keys_by_start else None


def test_as_of_join_returns_latest_valid_version_or_null(spark, versions):
    timestamps = [None, *(day(half_days / 2) for half_days in range(-130, 400))]
    events = [
        (product_id, ts) for product_id in (None, 0, 1, 2, 3, 9) for ts in timestamps
    ]
    result_df = join_as_of(
        create_small_df(spark, events, "product_id bigint, at timestamp_ntz"),
        make_df(spark, PRODUCT_HISTORY, versions),
        key="product_id",
        time="at",
        columns=["surrogate_key"],
    )
    assert_rows(
        result_df, [(*event, find_version_as_of(versions, *event)) for event in events]
    )


def test_versions_as_of_exclude_products_without_valid_version(spark, versions):
    timestamps = [day(n) for n in range(-70, 200, 3)]
    result_df = get_versions_as_of(
        make_df(spark, PRODUCT_HISTORY, versions), "product_id", timestamps
    )
    rows = [
        (ts, id, find_version_as_of(versions, id, ts))
        for ts in timestamps
        for id in range(4)
    ]
    expected = [row for row in rows if row[2] is not None]
    assert_rows(result_df.select("as_of", "product_id", "surrogate_key"), expected)
