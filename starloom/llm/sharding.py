"""Partition documents into size-balanced shards using a k-d tree over their metadata.

Each node covers a range of shards and is identified by the first shard id in that range. It is split
at the byte-weighted median of the dimension with the widest spread. All nodes on a level are split
together. Exact medians are found by iteratively refining histograms, so rows are not shuffled and
only one row per node is collected to the driver. Building the tree never rereads the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, when, xxhash64
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starloom.llm.corpus import DOC_KEY, TEXT_EXPR, join_by_document
from starloom.operators.numbering import with_row_number
from starloom.operators.skew import with_group_aggregates
from starloom.runtime import create_small_df, temporary_table

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 1 << 30
# Per-row overhead in bytes, in addition to the text.
ID_BYTES = 8
# Limits the data that is collected and broadcast, which is one small row per shard.
MAX_SHARDS = 1 << 20
# A group of duplicate texts may be split across shards once it exceeds this fraction of a shard.
WHOLE_GROUP_SHARE = 0.05
BINS = 4096

# A row's sort key in each dimension is its coordinate, followed by a text hash as a tiebreaker.
COORDINATE_BITS = 20
TIE_BITS = 42


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row of `docs` to a shard and a consecutive slot within that shard.

    Returns `doc_key`, `size`, `crc32` (the text checksum), `shard` and `slot`.

    The shard count is derived from `target_bytes` unless `shards` is given. Numeric, date and
    timestamp dimensions are ordered; all others are categorical. Null, NaN and infinity sort first.
    Duplicate texts are assigned as one unit, at their minimum coordinates, unless their total size
    exceeds both the largest row and 5% of a shard. Shard sizes differ from the mean by at most one
    unit, so very long texts or small inputs can leave some shards empty.

    Null text is treated as empty. Duplicate rows share a shard and each get their own slot. Slots
    are ordered by doc_id, nulls first. Other columns are ignored. Empty input returns no rows.
    """
    metadata_df = docs.select(
        expr(DOC_KEY),
        expr(f"bigint(octet_length({TEXT_EXPR})) + {ID_BYTES} AS size"),
        expr(f"crc32({TEXT_EXPR}) AS crc32"),
        *(
            _dimension_coordinate(docs, col_name).alias(f"x{axis}")
            for axis, col_name in enumerate(dimensions)
        ),
    )
    with temporary_table(metadata_df) as metadata_df:
        total_bytes = metadata_df.selectExpr("nvl(sum(size), 0)").first()[0]
        shards = max(ceil(total_bytes / target_bytes), 1) if shards is None else shards
        if not dimensions or not 0 < shards <= MAX_SHARDS:
            raise ValueError(f"It takes a dimension, and from 1 to {MAX_SHARDS} shards")
        with temporary_table(
            _build_points(metadata_df, len(dimensions), total_bytes / shards)
        ) as points_df:
            assigned_df = _build_kd_tree(points_df, len(dimensions), shards).drop(
                "keys"
            )
            numbered_df = with_row_number(assigned_df, ["shard", "doc_key"])
    offsets_df = numbered_df.groupBy("shard").agg(expr("min(row_no) AS start"))
    return numbered_df.join(broadcast(offsets_df), "shard").selectExpr(
        "doc_key", "size", "crc32", "shard", "row_no - start AS slot"
    )


def write_shards(docs: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write `docs` to a new directory as one Parquet file per shard, sorted by slot.

    The `shard` partition column replaces any existing column of that name.
    """
    positions_df = assignment_df.groupBy("doc_key").agg(
        expr("min(shard) shard"), expr("min(slot) slot")
    )
    (
        join_by_document(docs.drop("shard"), positions_df)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", "doc.*")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _dimension_coordinate(docs: DataFrame, col_name: str) -> Column:
    column = docs[col_name]
    data_type = docs.schema[col_name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(column.cast("double")) < float("inf"), column.cast("double"))
    return when(column.isNotNull(), xxhash64(column).cast("double"))


def _build_points(
    metadata_df: DataFrame, num_axes: int, shard_bytes: float
) -> DataFrame:
    """Assign all rows to the root node, with integer `keys` scaled to the same range on each axis."""
    extents = (
        f"array(nvl(min(x{axis}), 0), nvl(max(x{axis}), 0))" for axis in range(num_axes)
    )
    max_row_bytes, *extents = metadata_df.selectExpr(
        "nvl(max(size), 0)", *extents
    ).first()

    min_exprs = {f"lowest{axis}": f"min(x{axis})" for axis in range(num_axes)}
    grouped_df = with_group_aggregates(
        metadata_df.selectExpr("*", "doc_key.text_hash"),
        ["text_hash"],
        {"group_bytes": "sum(size)", **min_exprs},
    )
    # Salt oversized groups by doc_key in only the low half of the tiebreaker, so rows stay adjacent.
    is_oversized = (
        f"group_bytes > {max(max_row_bytes, int(WHOLE_GROUP_SHARE * shard_bytes))}"
    )
    salt = f"IF({is_oversized}, xxhash64(doc_key) & {2 ** (TIE_BITS // 2) - 1}, 0)"
    tiebreaker = f"((text_hash ^ {salt}) & {2**TIE_BITS - 1})"
    keys = []
    for axis, (low, high) in enumerate(extents):
        scaled = f"try_divide(lowest{axis} / 2 - {low / 2}D, {high / 2 - low / 2}D)"
        coordinate = f"nvl(1 + bigint({scaled} * {2**COORDINATE_BITS - 2}), 0)"
        keys.append(f"shiftleft({coordinate}, {TIE_BITS}) | {tiebreaker}")
    keys = f"array({', '.join(keys)}) AS keys"
    return grouped_df.selectExpr("doc_key", "size", "crc32", keys, "0 AS shard")


def _build_kd_tree(points_df: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Split nodes level by level, assigning rows above each split key to the node's middle `shard`."""
    bounds = [0, shards]
    while midpoints := {
        start: (start + end) // 2 for start, end in pairwise(bounds) if end - start > 1
    }:
        medians = _find_weighted_medians(
            points_df, _plan_splits(points_df, num_axes, midpoints, shards)
        )
        splits_df = create_small_df(
            points_df.sparkSession,
            [(node, axis, key, midpoints[node]) for node, axis, key in medians],
            "shard int, axis int, cut bigint, middle int",
        )
        points_df = points_df.join(broadcast(splits_df), "shard", "left").selectExpr(
            "doc_key",
            "size",
            "crc32",
            "keys",
            "IF(keys[axis] > cut, middle, shard) AS shard",
        )
        bounds = sorted([*bounds, *midpoints.values()])
    return points_df


def _plan_splits(
    points_df: DataFrame, num_axes: int, midpoints: dict[int, int], shards: int
) -> list[tuple]:
    """Return (node, widest axis, min key, max key, target left-child bytes) for each node to split.

    Splits target corpus-wide multiples of the mean shard size, so errors do not accumulate.
    """
    extents = ", ".join(
        f"array(min(keys[{axis}]), max(keys[{axis}]))" for axis in range(num_axes)
    )
    node_stats = (
        points_df.groupBy("shard")
        .agg(F.sum("size"), expr(f"array({extents})"))
        .collect()
    )
    total_bytes = sum(size for _, size, _ in node_stats)
    byte_offset = 0
    searches = []
    for node, size, extents in sorted(node_stats):
        if node in midpoints:
            widths = [(high >> TIE_BITS) - (low >> TIE_BITS) for low, high in extents]
            axis = widths.index(max(widths))
            left_bytes = total_bytes * midpoints[node] // shards - byte_offset
            searches.append((node, axis, *extents[axis], min(max(left_bytes, 1), size)))
        byte_offset += size
    return searches


def _find_weighted_medians(
    points_df: DataFrame, searches: list[tuple]
) -> list[tuple[int, int, int]]:
    """Return (node, axis, key) per search, where the key's cumulative size is nearest the target."""
    schema = "shard int, axis int, low bigint, high bigint, wanted bigint"
    medians = []
    while searches:
        median_bins_df = (
            points_df.join(
                broadcast(create_small_df(points_df.sparkSession, searches, schema)),
                "shard",
            )
            .selectExpr("*", "keys[axis] AS key")
            .filter("key BETWEEN low AND high")
            .selectExpr("*", f"(key - low) div ((high - low) div {BINS} + 1) AS bin")
            .groupBy("shard", "axis", "wanted", "bin")
            .agg(
                expr("min(key) AS low"),
                expr("max(key) AS high"),
                expr("sum(size) AS size"),
            )
            .selectExpr(
                "*", "sum(size) OVER (PARTITION BY shard ORDER BY bin) - size AS before"
            )
            .selectExpr(
                "shard", "axis", "low", "high", "wanted - before AS wanted", "size"
            )
            .filter("wanted BETWEEN 1 AND size")
        )
        searches = []
        for node, axis, low, high, left_bytes, size in median_bins_df.collect():
            if low < high:
                searches.append((node, axis, low, high, left_bytes))
            else:
                medians.append((node, axis, low if 2 * left_bytes >= size else low - 1))
    return medians
