"""An exact set similarity join that compares only sets which share their rarest tokens.

It uses prefix and position filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With tokens sorted by ascending frequency, two similar sets must have their first
shared token within a short prefix, and likewise their second and third. Sets are therefore blocked
by a prefix token, and oversized blocks are split by the next one. Splitting never drops a match.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.pairs import pairs_within
from starloom.operators.skew import with_group_aggregates
from starloom.runtime import checkpoint

MAX_BLOCK_SIZE = 256
# Each split multiplies the blocks per set. Blocks still oversized after this many tokens are tiled.
MAX_BLOCK_TOKENS = 4


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Find all pairs `id_a` < `id_b` whose Jaccard `similarity` is at least `threshold`.

    `sets` must have a unique `id` and an array of distinct `tokens`.
    """
    tokens = sets.selectExpr("id", "explode(tokens) AS token")
    sorted_sets = checkpoint(
        with_group_aggregates(tokens, ["token"], {"uses": "count(*)"})
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(uses, token))).token AS tokens"))
    )
    max_overlap = "a.depth + least(a.length - a.used, b.length - b.used)"
    candidates = (
        pairs_within(
            _assign_blocks(sorted_sets, threshold, max_block_size),
            "block",
            "id",
            "size",
        )
        .filter(_meets_threshold_expr(max_overlap, "a.length + b.length", threshold))
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )
    return (
        candidates.join(sorted_sets.toDF("id_a", "a"), "id_a")
        .join(sorted_sets.toDF("id_b", "b"), "id_b")
        .selectExpr(
            "*", "size(array_intersect(a, b)) AS shared", "size(a) + size(b) AS lengths"
        )
        .filter(_meets_threshold_expr("shared", "lengths", threshold))
        .selectExpr("id_a", "id_b", "shared / (lengths - shared) AS similarity")
    )


def _meets_threshold_expr(overlap: str, total_size: str, threshold: Fraction) -> str:
    """Build the predicate overlap / (total_size - overlap) >= threshold in integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator}L >= ({total_size}) * {numerator}L"


def _assign_blocks(
    sorted_sets: DataFrame, threshold: Fraction, max_size: int
) -> DataFrame:
    """Assign each set to blocks, each keyed by `depth` of the set's first `used` tokens."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"int((length * {numerator}L + {denominator - 1}) DIV {denominator})"
    pending = sorted_sets.selectExpr(
        "id", "tokens", "size(tokens) length", "0L block", "0 used"
    )
    final_blocks = []
    for depth in range(1, MAX_BLOCK_TOKENS + 1):
        members = (
            pending.filter("used < length")
            .selectExpr(
                "*",
                f"explode(sequence(used + 1, least(length, length - {min_overlap} + {depth}))) next",
            )
            .selectExpr(
                "id",
                "tokens",
                "length",
                "xxhash64(block, tokens[next - 1]) block",
                "next AS used",
            )
        )
        members_with_size = checkpoint(
            with_group_aggregates(members, ["block"], {"size": "count(*)"})
        )
        # A set short enough to match on these tokens alone must also stay in the current block.
        keep_condition = f"size <= {max_size} OR {min_overlap} <= {depth} OR {depth == MAX_BLOCK_TOKENS}"
        final_blocks.append(
            members_with_size.filter(keep_condition).selectExpr(
                "* EXCEPT (tokens)", f"{depth} AS depth"
            )
        )
        pending = members_with_size.filter(f"size > {max_size}")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, final_blocks).filter("size > 1")
