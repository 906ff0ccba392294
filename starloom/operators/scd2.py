"""SCD Type 2 dimensions: one row per version, valid from `start_date` up to `end_date`.

Throughout this module, `table` describes the source rows (key and tracked attributes). By default,
a version is created only for a set of values that the key has *never* had:

* Rows differ only if an attribute is non-null in both and unequal, so changes to or from null are
  ignored, and an all-null version blocks all later ones.
* A row becomes a version only if it differs from all the key's versions, including closed ones. So
  after A, B, A the key has two closed versions and no open one.

`merge(..., standard=True)` uses standard SCD2 semantics instead and records both kinds of change.
A key gains at most one version per load, which bounds the fan-out of a join on the key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.comparison import attributes_differ, attributes_equal
from starloom.functions.time import timestamp
from starloom.model import Table
from starloom.operators.numbering import assign_surrogate_keys
from starloom.operators.timelines import build_timelines, dedupe_consecutive_expr
from starloom.runtime import checkpoint


def _differs(table: Table, standard: bool = False) -> str:
    if standard:
        return f"(NOT {attributes_equal('version', 'listed', table.attributes)})"
    return attributes_differ("version", "listed", table.attributes)


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the versions with no `end_date`."""
    return history.filter("end_date IS NULL")


def find_changed_versions(
    history: DataFrame, staged: DataFrame, table: Table
) -> DataFrame:
    """Find open versions that differ from their key's staged row."""
    join_condition = expr(
        f"version.{table.key} = listed.{table.key} AND {_differs(table)}"
    )
    return (
        get_open_versions(history)
        .alias("version")
        .join(staged.alias("listed"), join_condition, "semi")
    )


def find_new_versions(
    staged: DataFrame, history: DataFrame, table: Table, standard: bool = False
) -> DataFrame:
    """Find staged rows that differ from every version of their key (every open one if `standard`).

    The key has its own equality condition to allow an equi-join. A NOT IN over all columns would be
    planned as a broadcast nested loop join against the history.
    """
    versions = get_open_versions(history) if standard else history
    join_condition = expr(
        f"version.{table.key} = listed.{table.key} AND NOT {_differs(table, standard)}"
    )
    return staged.alias("listed").join(
        versions.alias("version"), join_condition, "left_anti"
    )


def _close_open_versions(
    history: DataFrame, updates: DataFrame, key: str, end_date_expr: str
) -> DataFrame:
    """Set open versions' `end_date` from their key's row in `updates`. Closed ones skip the join."""
    columns = [
        f"{end_date_expr} AS end_date" if c == "end_date" else f"version.{c}"
        for c in history.columns
    ]
    joined = (
        get_open_versions(history)
        .alias("version")
        .join(updates.alias("listed"), key, "left")
    )
    return history.filter("end_date IS NOT NULL").unionByName(
        joined.selectExpr(*columns)
    )


def close_versions(
    history: DataFrame,
    staged: DataFrame,
    table: Table,
    run_time: datetime,
    standard: bool = False,
) -> DataFrame:
    """Close open versions that differ from their staged row, and return the full history."""
    end_date_expr = f"IF(listed.is_staged AND {_differs(table, standard)}, {timestamp(run_time)}, NULL)"
    return _close_open_versions(
        history, staged.selectExpr("*", "true AS is_staged"), table.key, end_date_expr
    )


def new_versions(
    history: DataFrame,
    staged: DataFrame,
    table: Table,
    run_time: datetime,
    standard: bool = False,
    max_issued_key: int = 0,
) -> DataFrame:
    """Build the open versions to insert for the staged rows.

    Surrogate keys start after `max_issued_key` and all keys in the history.
    """
    versions = find_new_versions(staged, history, table, standard).selectExpr(
        *table.columns,
        f"{timestamp(run_time)} AS start_date",
        "CAST(NULL AS timestamp_ntz) AS end_date",
    )
    return assign_surrogate_keys(versions, [table.key], history, max_issued_key)


def merge(
    history: DataFrame,
    staged: DataFrame,
    table: Table,
    run_time: datetime,
    standard: bool = False,
    max_issued_key: int = 0,
) -> DataFrame:
    """Merge `staged`, which must have one row per key, into the history. The merge is idempotent.

    Old versions end and new ones start at the same `run_time`, so a changed key has no gap.
    """
    updated_history = close_versions(history, staged, table, run_time, standard)
    return updated_history.unionByName(
        new_versions(history, staged, table, run_time, standard, max_issued_key)
    )


def preview_merge(history: DataFrame, staged: DataFrame, table: Table) -> DataFrame:
    """Report what `merge` would do with each staged row.

    A row is `lost` if it inserts no version even though no open version matches it exactly.
    """
    has_version = "version.start_date IS NOT NULL"
    is_open = f"{has_version} AND version.end_date IS NULL"
    is_equal = attributes_equal("version", "listed", table.attributes)
    return (
        staged.alias("listed")
        .join(history.alias("version"), table.key, "left")
        .groupBy(table.key)
        .agg(
            expr(f"any({has_version}) AS known"),
            expr(f"any({is_open} AND {_differs(table)}) AS closes"),
            expr(f"NOT any({has_version} AND NOT {_differs(table)}) AS inserts"),
            expr(f"any({is_open} AND {is_equal}) AS shown"),
        )
        .selectExpr(
            table.key, "known", "closes", "inserts", "NOT inserts AND NOT shown AS lost"
        )
    )


def _collect_changes(snapshots: DataFrame, table: Table) -> DataFrame:
    """Collect each key's snapshots into an array, dropping consecutive duplicates as no-ops."""
    return build_timelines(snapshots, table).selectExpr(
        table.key, f"{dedupe_consecutive_expr('timeline', table.attributes)} AS edits"
    )


def _first_change_ts_expr(changes_expr: str, table: Table) -> str:
    is_changed = attributes_differ("version", "edit", table.attributes)
    return f"get(filter({changes_expr}, edit -> {is_changed}), 0).snapshot_ts"


def _versions_from_changes(
    changes: DataFrame, table: Table, history: DataFrame | None
) -> DataFrame:
    """Build a version from each change that differs from all previously accepted versions."""
    attribute_fields = ", ".join(f"version.{column}" for column in table.attributes)
    end_date_expr = _first_change_ts_expr("slice(edits, place + 2, size(edits))", table)
    candidates = changes.selectExpr(
        table.key,
        f"""transform(edits, (version, place) -> struct(
            version.snapshot_ts AS start_date, {end_date_expr} AS end_date, {attribute_fields})) AS candidates""",
    )
    if history is not None:
        candidate_struct = (
            f"struct(start_date, end_date, {', '.join(table.attributes)})"
        )
        exploded = candidates.selectExpr(table.key, "inline_outer(candidates)")
        candidates = (
            find_new_versions(exploded, history, table)
            .groupBy(table.key)
            .agg(expr(f"sort_array(collect_list({candidate_struct})) AS candidates"))
        )
    deduplicated_expr = f"""aggregate(candidates, slice(candidates, 1, 0), (kept, listed) ->
        IF(forall(kept, version -> {_differs(table)}), concat(kept, array(listed)), kept))"""
    return candidates.selectExpr(table.key, f"inline({deduplicated_expr})").selectExpr(
        *table.columns, "start_date", "end_date"
    )


def build_versions(snapshots: DataFrame, table: Table) -> DataFrame:
    """Build the versions that `replay` produces from an empty history, without surrogate keys."""
    return _versions_from_changes(_collect_changes(snapshots, table), table, None)


def replay(
    snapshots: DataFrame,
    table: Table,
    history: DataFrame | None = None,
    max_issued_key: int = 0,
) -> DataFrame:
    """Return the history equivalent to running one `merge` per `snapshot_ts`, oldest first.

    The cost does not multiply with the number of extracts: each key's snapshots are reduced in
    order within a single row.
    """
    order_by = ["start_date", table.key]
    if history is None:
        return assign_surrogate_keys(
            checkpoint(build_versions(snapshots, table)), order_by
        )
    changes = checkpoint(_collect_changes(snapshots, table))
    updated_history = _close_open_versions(
        history, changes, table.key, _first_change_ts_expr("edits", table)
    )
    inserts = _versions_from_changes(changes, table, history)
    return updated_history.unionByName(
        assign_surrogate_keys(inserts, order_by, history, max_issued_key)
    )


def rollback(history: DataFrame, as_of: datetime) -> DataFrame:
    """Roll the history back to its state after all loads up to and including `as_of`."""
    return history.filter(f"start_date <= {timestamp(as_of)}").withColumn(
        "end_date", expr(f"IF(end_date <= {timestamp(as_of)}, end_date, NULL)")
    )
