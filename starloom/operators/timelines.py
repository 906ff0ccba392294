"""Per-key history and change detection across a series of extracts.

A key has at most one record per extract, so the arrays and windows here are bounded by the
number of extracts and do not grow with data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.functions.comparison import attributes_equal
from starloom.functions.time import in_timestamps
from starloom.model import Table
from starloom.runtime import create_small_df


def list_extract_timestamps(
    df: DataFrame, skip: Iterable[datetime] = ()
) -> list[datetime]:
    """Return the distinct `snapshot_ts` values (one per load) not in `skip`, oldest first.

    If the source is partitioned by extract, the partitions in `skip` are pruned.
    """
    timestamps = (
        df.filter(f"NOT {in_timestamps('snapshot_ts', skip)}")
        .selectExpr("snapshot_ts")
        .distinct()
    )
    return sorted(row.snapshot_ts for row in timestamps.collect())


def find_new_or_grown_extracts(
    df: DataFrame, known_counts: Mapping[datetime, int]
) -> dict[datetime, int]:
    """Return the row count of each extract that is new or has grown relative to `known_counts`."""
    counts = df.groupBy("snapshot_ts").count().collect()
    return {
        extract: count
        for extract, count in counts
        if count > known_counts.get(extract, 0)
    }


def build_timelines(snapshots: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, with its records collected into a `timeline` array, oldest first.

    Exact duplicates are removed before the shuffle.
    """
    record_expr = f"struct(snapshot_ts, {', '.join(table.attributes)})"
    return snapshots.groupBy(table.key).agg(
        expr(f"sort_array(collect_set({record_expr})) timeline")
    )


def dedupe_consecutive_expr(timeline: str, attributes: Sequence[str]) -> str:
    """Build SQL that drops array elements equal to their predecessor on all `attributes`."""
    is_duplicate = attributes_equal("this", f"get({timeline}, place - 1)", attributes)
    return f"filter({timeline}, (this, place) -> place = 0 OR NOT {is_duplicate})"


def find_value_runs(snapshots: DataFrame, table: Table) -> DataFrame:
    """Return one row per run of equal values. A key's absence from an extract does not end a run."""
    run_columns = ", ".join(f"run.{column}" for column in table.attributes)
    return (
        build_timelines(snapshots, table)
        .selectExpr(
            table.key,
            f"{dedupe_consecutive_expr('timeline', table.attributes)} AS runs",
        )
        .selectExpr(
            table.key,
            f"""inline(transform(runs, (run, place) -> struct({run_columns},
                run.snapshot_ts AS start_date, get(runs, place + 1).snapshot_ts AS end_date)))""",
        )
    )


def diff_snapshots(snapshots: DataFrame, table: Table) -> DataFrame:
    """Build a change feed by comparing each full snapshot with the previous one.

    Returns one row per extract and changed key, with `operation` (insert, update or delete) and the
    before and after values as the structs `old` and `new`. A key that reappears is inserted again.
    """
    timestamps = list_extract_timestamps(snapshots)
    # One row per extract, so this is small enough to broadcast at any scale.
    next_extract_lookup = create_small_df(
        snapshots.sparkSession,
        zip(timestamps, [*timestamps[1:], None]),
        "snapshot_ts timestamp_ntz, next_extract timestamp_ntz",
    )
    window = f"OVER (PARTITION BY {table.key} ORDER BY snapshot_ts)"
    values_expr = f"struct({', '.join(table.attributes)})"
    return (
        build_timelines(snapshots, table)
        .selectExpr(table.key, "inline(timeline)")
        .join(broadcast(next_extract_lookup), "snapshot_ts")
        .selectExpr(
            table.key,
            "snapshot_ts",
            "next_extract",
            f"{values_expr} AS listed",
            f"IF(lag(next_extract) {window} = snapshot_ts, lag({values_expr}) {window}, NULL) AS before",
            f"NOT lead(snapshot_ts) {window} <=> next_extract AS vanishes",
        )
        .selectExpr(
            table.key,
            """stack(2,
                snapshot_ts,
                CASE WHEN before IS NULL THEN 'insert' WHEN before <> listed THEN 'update' END,
                before, listed,
                next_extract, IF(vanishes, 'delete', NULL), listed, NULL
            ) AS (snapshot_ts, operation, old, new)""",
        )
        .filter("operation IS NOT NULL")
    )


def versions_from_changes(change_feed: DataFrame, table: Table) -> DataFrame:
    """Convert the output of `diff_snapshots` into versions, with an `end_reason` on closed ones."""
    window = f"OVER (PARTITION BY {table.key} ORDER BY snapshot_ts)"
    return (
        change_feed.selectExpr(
            "*",
            f"lead(snapshot_ts) {window} AS end_date",
            f"lead(operation) {window} AS ended_by",
        )
        .filter("operation <> 'delete'")
        .selectExpr(
            table.key,
            "new.*",
            "snapshot_ts AS start_date",
            "end_date",
            "decode(ended_by, 'update', 'changed', 'delete', 'deleted') AS end_reason",
        )
    )
