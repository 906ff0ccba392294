"""SCD Type 3 dimensions: one row per key, with a `previous_` column for each attribute.

`table` describes the source rows (key and tracked attributes). By default, every load containing a
key shifts its current values into the previous columns even if nothing changed, so an extract must
never be applied twice. With `on_change`, values shift only when at least one attribute changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.model import Table
from starloom.operators.timelines import build_timelines, dedupe_consecutive_expr


def _attributes_struct_expr(table: Table, prefix: str = "") -> str:
    return "struct(" + ", ".join(f"{prefix}{c} AS {c}" for c in table.attributes) + ")"


def _select_current_and_previous(
    states: DataFrame, table: Table, before_first: str = "NULL"
) -> DataFrame:
    """Select the last element of the `states` array as current and the one before as previous."""
    columns = [
        expression
        for column in table.attributes
        for expression in (
            f"older.{column} AS previous_{column}",
            f"newer.{column} AS {column}",
        )
    ]
    return states.selectExpr(
        table.key,
        f"IF(size(states) > 1, element_at(states, -2), {before_first}) AS older",
        "element_at(states, -1) AS newer",
    ).selectExpr(table.key, *columns)


def _apply_loads(
    dimension: DataFrame, loads: DataFrame, table: Table, on_change: bool
) -> DataFrame:
    """Apply each key's array of loaded values, `states`, to the dimension."""
    existing = dimension.selectExpr(
        table.key,
        f"{_attributes_struct_expr(table, 'previous_')} AS previous",
        f"array({_attributes_struct_expr(table)}) AS stored",
    )
    states = existing.join(loads, table.key, "full").selectExpr(
        table.key,
        "previous",
        "concat(nvl(stored, array()), nvl(states, array())) AS states",
    )
    if on_change:
        deduplicated_expr = dedupe_consecutive_expr("states", table.attributes)
        states = states.selectExpr(
            table.key, "previous", f"{deduplicated_expr} AS states"
        )
    return _select_current_and_previous(states, table, before_first="previous")


def init_previous_columns(staged: DataFrame, table: Table) -> DataFrame:
    """Build the dimension for an initial load, with all previous values set to null."""
    return _select_current_and_previous(
        staged.selectExpr(
            table.key, f"array({_attributes_struct_expr(table)}) AS states"
        ),
        table,
    )


def merge(
    dimension: DataFrame, staged: DataFrame, table: Table, on_change: bool = False
) -> DataFrame:
    """Merge `staged`, which must have one row per key, into the dimension.

    Staged values overwrite the current ones even if null. Keys absent from `staged` are unchanged.
    """
    loads = staged.selectExpr(
        table.key, f"array({_attributes_struct_expr(table)}) AS states"
    )
    return _apply_loads(dimension, loads, table, on_change)


def replay(
    dimension: DataFrame, snapshots: DataFrame, table: Table, on_change: bool = False
) -> DataFrame:
    """Return the dimension equivalent to running one `merge` per `snapshot_ts`, oldest first."""
    loads = build_timelines(snapshots, table).selectExpr(
        table.key,
        f"transform(timeline, listed -> {_attributes_struct_expr(table, 'listed.')}) AS states",
    )
    return _apply_loads(dimension, loads, table, on_change)
