"""Detect hot keys and handle data skew in joins and aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starloom.runtime import fits_broadcast, shuffle_partitions

# Below this share of the rows, a sketch would cost more than an exact count.
MIN_SKETCH_SHARE = 1e-4
# Salts hash to random partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 4
# Sketches are first merged in this many groups, so that no single task has to read them all.
SKETCH_GROUPS = 256


def find_heavy_hitters(
    rows: DataFrame, value: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find the most frequent non-null values per `by` group, as `item` with an estimated `count`.

    `total` is the group's non-null count. Every value with at least `min_share` of that total is
    returned, and none with less than half that share: the estimation error is under a quarter of
    `min_share`, and the cutoff lies halfway between the two bounds.
    """
    max_error = min_share / 4
    top_k_expr = f"approx_top_k(item, {ceil(1 / max_error)}, {ceil(3 / max_error)})"
    frequent_items_expr = (
        f"filter({top_k_expr}, top -> top.count >= {max_error}D * count(*))"
    )
    return (
        rows.filter(f"{value} IS NOT NULL")
        .selectExpr(
            *by, f"{value} AS item", f"spark_partition_id() % {SKETCH_GROUPS} AS part"
        )
        .groupBy(*by, "part")
        .agg(expr("count(*) AS rows"), expr(f"{frequent_items_expr} AS notable"))
        .groupBy(*by)
        .agg(
            expr("sum(rows) AS total"),
            expr("flatten(collect_list(notable)) AS notable"),
        )
        .selectExpr(*by, "total", "inline(notable)")
        .groupBy(*by, "total", "item")
        .agg(expr("sum(count) AS count"))
        .filter(f"count >= {min_share - max_error}D * total")
    )


def hot_values(rows: DataFrame, value: str) -> list:
    """Return the values with enough rows to fill half a shuffle partition each.

    There are at most four per partition, and finding them shuffles only sketches or counts.
    """
    min_share = 0.5 / shuffle_partitions(rows.sparkSession)
    if min_share >= MIN_SKETCH_SHARE:
        heavy_hitters = find_heavy_hitters(rows, value, min_share)
    else:
        items = rows.selectExpr(f"{value} AS item").dropna()
        heavy_hitters = (
            items.groupBy("item")
            .count()
            .filter(col("count") >= min_share * items.count())
        )
    return sorted(row.item for row in heavy_hitters.collect())


def build_hot_group_predicate(
    rows: DataFrame, group_columns: Sequence[str]
) -> str | None:
    """Build a predicate matching the hot groups of `rows`, or return None if there are none.

    The null group can also be hot. Detection is skipped if `rows` is small enough to broadcast.
    """
    if fits_broadcast(rows):
        return None
    hash_expr = f"xxhash64({', '.join(group_columns)})"
    hot_hashes = hot_values(rows, hash_expr)
    return f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else None


def skew_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    spread_by: str = "*",
) -> DataFrame:
    """Join rows with arbitrarily skewed keys to a dimension of any size.

    A dimension within the broadcast threshold uses a regular join. Otherwise, rows with hot keys
    are salted across all partitions, and only those keys' dimension rows are replicated per salt.
    Detecting hot keys takes one scan of the join key; pass `keys_from` to scan that instead if
    `rows` is expensive to compute twice. Each row's salt is derived from the `spread_by` columns.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    is_hot = (
        None
        if fits_broadcast(dimension)
        else build_hot_group_predicate(keys_from or rows, join_keys)
    )
    if not is_hot:
        return rows.join(dimension, join_keys, how)
    salt_count_expr = f"IF({is_hot}, {SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)}, 1)"
    # Include the partition id in the hash so that even exact duplicate rows are distributed.
    salt_expr = f"pmod(hash(spark_partition_id(), {spread_by}), {salt_count_expr})"
    salted = rows.selectExpr("*", f"{salt_expr} AS salt")
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS salt"
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    group_columns: Sequence[str],
    aggregates: Mapping[str, str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the named aggregates of each row's group, for groups of any size.

    A window processes a whole group in one task. So does a join with the aggregate, since adaptive
    query execution cannot split a join that reuses an aggregate's partitioning. Only non-skewed
    groups therefore use a window. Hot groups are aggregated separately, and the small result is
    broadcast to avoid shuffling their rows.

    `rows` is read more than once. If it is an expensive selection from `keys_from`, hot groups are
    detected there instead. Rows with a null in any of the `group_columns` are dropped.
    """
    partition_keys = ", ".join(group_columns)
    rows = rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in group_columns)
    )
    window_exprs = [
        f"{sql} OVER (PARTITION BY {partition_keys}) AS {name}"
        for name, sql in aggregates.items()
    ]
    is_hot = build_hot_group_predicate(keys_from or rows, group_columns)
    if not is_hot:
        return rows.selectExpr("*", *window_exprs)

    hot_rows = rows.filter(is_hot)
    hot_aggregates = hot_rows.groupBy(*group_columns).agg(
        *(expr(sql).alias(name) for name, sql in aggregates.items())
    )
    non_hot_rows = rows.filter(f"NOT {is_hot}").selectExpr("*", *window_exprs)
    return non_hot_rows.unionByName(
        hot_rows.join(broadcast(hot_aggregates), list(group_columns))
    )
