"""Bounded training samples that do not depend on how the rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.llm.corpus import deterministic_uniform

# The pre-filter keeps about twice the quota plus this many rows per class before the exact limit.
OVERSAMPLE_ROWS = 50


def sample_per_class(
    df: DataFrame, class_cols: Sequence[str], quota: int, uniform_expr: str
) -> DataFrame:
    """Return a stratified sample of the `quota` rows with the lowest `uniform_expr` per class.

    `weight` is the number of rows each sampled row represents. Rows are pre-filtered before the
    shuffle, so classes may be of any size, but the number of classes should be small.
    """
    partition_by = f"PARTITION BY {', '.join(class_cols)}"
    class_sizes = df.groupBy(*class_cols).agg(expr("count(*) AS class_size"))
    return (
        df.join(broadcast(class_sizes), list(class_cols))
        .filter(f"{uniform_expr} * class_size < {2 * quota + OVERSAMPLE_ROWS}")
        .selectExpr(
            "*", f"row_number() OVER ({partition_by} ORDER BY {uniform_expr}) AS place"
        )
        .filter(f"place <= {quota}")
        .selectExpr(*df.columns, f"class_size / least(class_size, {quota}) AS weight")
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, quota: int) -> DataFrame:
    """Sample up to `quota` rows per label, deduplicated by `doc_id`, adding `label` and `weight`.

    Null ids, null labels and ids with conflicting labels are excluded.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(expr("min(label) AS label"), expr("max(label) AS highest"))
        .filter("label = highest")
        .select("doc_id", "label")
        .join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = sample_per_class(
        valid_labels, ["label"], quota, deterministic_uniform("doc_id")
    )
    row_hash = f"xxhash64({', '.join(df.columns)})"
    return (
        df.join(broadcast(sample), "doc_id")
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY doc_id ORDER BY {row_hash}) AS place"
        )
        .filter("place = 1")
        .drop("place")
    )
