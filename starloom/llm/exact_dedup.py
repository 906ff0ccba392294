"""Exact text deduplication, using a three-stage salted aggregation to avoid skew.

1. Each task partially aggregates the duplicates it reads into one text and a list of IDs.
2. The partial aggregates are merged by digest and salt.
3. The per-salt results of each digest are combined.

Every stage groups by the full text as well as the digest, so a hash collision never merges two
texts. The number of salts per digest scales with its row count. Most digests need only one and are
complete after the second stage, so their texts are shuffled just once. Everything runs in the JVM.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from starloom.llm.corpus import TEXT_EXPR, ascii_lower
from starloom.runtime import scratch_table

COPIES_PER_SALT = 1000
# Caps the size of the broadcast table, which holds two numbers per salted digest.
MAX_SALTED_DIGESTS = 1 << 20


def find_exact_duplicate_groups(
    docs: DataFrame,
    digest_expr: str = "sha2(content, 256)",
    copies_per_salt: int = COPIES_PER_SALT,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of `docs`.

    Texts are duplicates if they match after ASCII lowercasing; `digest_expr` can reference the
    lowercased text as `content`. Null is treated as empty, and long texts are compared in full.
    Exactly one row per group is kept, even if that row is duplicated: the one with the largest
    doc_id, with nulls ranked lowest. Every row counts towards `group_size`. Other columns are
    ignored, and empty input produces empty output.
    """
    df = docs.selectExpr("doc_id", f"{ascii_lower(TEXT_EXPR)} AS content")
    df = df.selectExpr(
        "*", f"{digest_expr} AS digest", "xxhash64(digest) AS short_digest"
    )
    groups = scratch_table(
        _aggregate_by_salt(df, scratch_table(_compute_salt_counts(df, copies_per_salt)))
    )

    unsalted = groups.filter("salt IS NULL").selectExpr(
        "digest", "members", "winner AS keep_id", "copies AS group_size", "true AS wins"
    )
    salted = groups.filter("salt IS NOT NULL")
    merged = salted.join(_merge_salted_groups(salted), "part").select(unsalted.columns)
    return (
        unsalted.union(merged)
        .selectExpr("* EXCEPT (members)", "posexplode(members) AS (place, member)")
        .selectExpr(
            "member.doc_id",
            "keep_id",
            "group_size",
            "wins AND place = 0 AS kept",
            "digest",
        )
    )


def _compute_salt_counts(df: DataFrame, copies_per_salt: int) -> DataFrame:
    """Return the number of `salts` for each digest that needs more than one.

    For very large corpora, the number of rows per salt is raised to stay within MAX_SALTED_DIGESTS.
    """
    rows_per_salt = max(copies_per_salt, ceil(df.count() / MAX_SALTED_DIGESTS))
    return (
        df.groupBy("short_digest")
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS salts"))
        .filter("salts > 1")
    )


def _aggregate_by_salt(df: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Run stages 1 and 2 as the partial and final steps of a single aggregation.

    Regardless of group size, each `members` array holds about one salt's share of the group's IDs,
    or those read by one task, whichever is larger. `salt` is null for unsalted digests.
    """
    # Salt by partition ID so that duplicates within a task can still be combined map-side.
    return (
        df.join(broadcast(salt_counts), "short_digest", "left")
        .withColumn("salt", spark_partition_id() % col("salts"))
        .groupBy("digest", "salt", "content")
        .agg(expr("sort_array(collect_list(struct(doc_id)), false) AS members"))
        .selectExpr(
            "monotonically_increasing_id() AS part",
            "digest",
            "salt",
            "IF(salt IS NULL, NULL, content) AS content",
            "members",
            "members[0].doc_id AS winner",
            "bigint(size(members)) AS copies",
        )
    )


def _merge_salted_groups(salted: DataFrame) -> DataFrame:
    """Run stage 3, returning the group's `keep_id` and `group_size` for each salted `part`.

    `wins` is true for the part that contains the row to keep.
    """
    return (
        salted.groupBy("digest", "content")
        .agg(
            expr("max(struct(winner, part)) AS best"),
            expr("sum(copies) AS group_size"),
            expr("collect_list(part) AS parts"),
        )
        .selectExpr("best", "group_size", "explode(parts) AS part")
        .selectExpr(
            "part", "best.winner AS keep_id", "group_size", "part = best.part AS wins"
        )
    )
