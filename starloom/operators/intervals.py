"""Point-in-time lookups in a version history.

A version is valid from `start_date` (inclusive) to `end_date` (exclusive). If versions overlap, the
one with the latest start is used. A timestamp in a gap matches no version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.time import (
    interval_contains,
    truncate_to_month,
    timestamp_array,
)
from starloom.operators.upsert import last_write_wins
from starloom.runtime import shuffle_partitions


def get_versions_as_of(
    history: DataFrame, key: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each key's valid version at each of the `timestamps`, with the time in `as_of`."""
    valid_times_expr = f"filter({timestamp_array(timestamps)}, time -> {interval_contains('start_date', 'end_date', 'time')})"
    # Repartition before the explode multiplies the rows. The aggregation reuses this partitioning.
    candidates = history.repartition(key).selectExpr(
        "*", f"explode({valid_times_expr}) AS as_of"
    )
    return last_write_wins(candidates, ["as_of", key], ["start_date", "surrogate_key"])


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the version valid for each event's `key` and `time`, or nulls if none is.

    Joining on the key alone would pair a hot key's many events with all its versions. Instead,
    events join only to their month's candidates: the versions that start or end within the month,
    and the latest one that spans it. Candidates are replicated for each salt used by that month's
    events, so a hot key's month is distributed across all tasks.
    """
    salt_expr = f"pmod(hash({', '.join(events.columns)}), {shuffle_partitions(events.sparkSession)})"
    salted_events = events.selectExpr(
        "*", f"{truncate_to_month(time)} AS month", f"{salt_expr} AS salt"
    )
    monthly_salts = salted_events.groupBy(key, "month").agg(
        expr("collect_set(salt) AS salts")
    )

    month_start = "CAST(month AS timestamp_ntz)"
    month_end = "CAST(add_months(month, 1) AS timestamp_ntz)"
    spans_month = (
        f"start_date <= {month_start} AND (end_date IS NULL OR end_date >= {month_end})"
    )
    fields = dict.fromkeys(["start_date", "surrogate_key", "end_date", *columns])
    version_struct = f"struct({', '.join(fields)})"
    candidates = (
        monthly_salts.join(history, key)
        .filter(
            f"start_date < {month_end} AND (end_date IS NULL OR end_date > {month_start})"
        )
        .groupBy(key, "month", "salts")
        .agg(
            expr(
                f"""array_append(collect_list(IF({spans_month}, NULL, {version_struct})),
                    max(IF({spans_month}, {version_struct}, NULL))) AS candidates"""
            )
        )
        .selectExpr(key, "month", "explode(salts) AS salt", "candidates")
    )
    valid_version_expr = f"array_max(filter(candidates, v -> {interval_contains('v.start_date', 'v.end_date', time)}))"
    return (
        salted_events.join(candidates, [key, "month", "salt"], "left")
        .selectExpr(*events.columns, f"{valid_version_expr} AS version")
        .selectExpr(*events.columns, *(f"version.{column}" for column in columns))
    )
