"""SCD Type 1 upserts: the latest record for each key overwrites the stored row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.comparison import attributes_equal
from starloom.model import Table


def last_write_wins(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus any extra per-key `aggregates`.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the
    shuffle. Nulls sort first in `order_by`.
    """
    value_columns = [
        column for column in df.columns if column not in (*key_columns, *order_by)
    ]
    latest_expr = f"max(struct({', '.join([*order_by, *value_columns])})) AS last_write"
    grouped = df.groupBy(*key_columns).agg(*map(expr, [latest_expr, *aggregates]))
    return grouped.selectExpr(
        *(f"{c}.*" if c == "last_write" else c for c in grouped.columns)
    )


def winners(batch: DataFrame, table: Table, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate a batch to the latest row per key, keeping only the table's columns."""
    latest = last_write_wins(
        batch.selectExpr(*table.columns, *order_by), [table.key], order_by
    )
    return latest.selectExpr(*table.columns)


def get_untouched_rows(
    target: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Return the target rows whose key is not in `updates`."""
    return target.join(updates, table.key, "left_anti")


def upsert(
    target: DataFrame, batch: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with nulls. Other rows are unchanged."""
    updates = winners(batch, table, order_by)
    return get_untouched_rows(target, updates, table).unionByName(updates)


def classify_upserts(target: DataFrame, batch: DataFrame, table: Table) -> DataFrame:
    """Classify each row by the action an upsert would take. `batch` must have one row per key.

    Adds `action` (insert, update or unchanged) and the target's values as the struct `old`.
    """
    existing = target.selectExpr(
        table.key, f"struct({', '.join(table.attributes)}) AS old"
    )
    return (
        batch.alias("new")
        .join(existing, table.key, "left")
        .selectExpr(
            "*",
            f"""CASE WHEN old IS NULL THEN 'insert'
                     WHEN {attributes_equal("old", "new", table.attributes)} THEN 'unchanged'
                     ELSE 'update' END AS action""",
        )
    )
