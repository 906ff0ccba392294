"""Change detection predicates for dimension rows."""

from __future__ import annotations

from collections.abc import Sequence


def attributes_differ(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a predicate that is true if any column differs and is non-null on both sides.

    `left` and `right` name structs or aliased DataFrames. The result is never null.
    """
    any_differs = " OR ".join(
        f"{left}.{column} <> {right}.{column}" for column in columns
    )
    return f"coalesce({any_differs}, false)"


def attributes_equal(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe equality predicate over all `columns`."""
    return (
        "("
        + " AND ".join(f"{left}.{column} <=> {right}.{column}" for column in columns)
        + ")"
    )
