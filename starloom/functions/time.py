"""Helpers for timezone-naive timestamps, independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(moment: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal.

    A load uses one literal for all its rows because the current time changes between actions.
    """
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def timestamp_array(timestamps: Iterable[datetime]) -> str:
    """Build an array literal from `timestamps`, which may be empty."""
    return (
        f"CAST(array({', '.join(map(timestamp, timestamps))}) AS array<timestamp_ntz>)"
    )


def in_timestamps(time: str, timestamps: Iterable[datetime]) -> str:
    """Build an IN predicate that supports partition pruning."""
    literals = ", ".join(map(timestamp, timestamps))
    return f"({time} IN ({literals}))" if literals else "false"


def seconds_between(start: str, end: str) -> str:
    """Compute exact seconds as a decimal. Unlike `timestampdiff`, ignores the session time zone."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def truncate_to_month(time: str) -> str:
    """Truncate `time` to the first day of its calendar month, as a date."""
    return f"trunc(CAST({time} AS date), 'month')"


def interval_contains(start: str, end: str, time: str) -> str:
    """Build a predicate that is true if `time` is in [start, end). A null end is unbounded."""
    return f"({start} <= {time} AND ({end} IS NULL OR {end} > {time}))"


def month_starts(start_date: date, end_date: date) -> list[datetime]:
    """Return midnight on the first of each month in the range, including both end months."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [datetime(month // 12, month % 12 + 1, 1) for month in months]
