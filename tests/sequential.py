"""Sequential pure-Python reference implementations of the loads, used to verify the Spark jobs."""

from __future__ import annotations

from datetime import datetime

from starloom.model import ENTITIES

# Maps each extract timestamp, oldest first, to its attribute values by business key.
Extracts = dict[datetime, dict[int, tuple]]


def differ(left: tuple, right: tuple) -> bool:
    return any(
        None not in pair and pair[0] != pair[1]
        for pair in zip(left, right, strict=True)
    )


def version_history(
    extracts: Extracts, existing_rows=(), standard: bool = False
) -> list[tuple]:
    history = [
        [key, id, tuple(values), start, end]
        for key, id, *values, start, end in existing_rows
    ]
    has_changed = (lambda left, right: left != right) if standard else differ
    for extracted_at, records in extracts.items():
        for id, values in sorted(records.items()):
            versions = [v for v in history if v[1] == id and not (standard and v[4])]
            if all(has_changed(version[2], values) for version in versions):
                max_surrogate_key = max((version[0] for version in history), default=0)
                history.append([max_surrogate_key + 1, id, values, extracted_at, None])
            for version in versions:
                if version[4] is None and has_changed(version[2], values):
                    version[4] = extracted_at
    return [(key, id, *values, start, end) for key, id, values, start, end in history]


def previous_values(extracts: Extracts, on_change: bool = False) -> list[tuple]:
    table = {}
    for records in extracts.values():
        for id, values in records.items():
            if id not in table:
                table[id] = ((None,) * len(values), values)
            elif not on_change or table[id][1] != values:
                table[id] = (table[id][1], values)
    return [(id, *sum(zip(*states, strict=True), ())) for id, states in table.items()]


def warehouse(
    extracts: list[dict[str, list[tuple]]], policy: str
) -> dict[str, dict[int, tuple]]:
    """Upsert valid rows using the given orphan policy: 'tables', 'atomic' or 'quarantine'."""
    tables = {entity.name: {} for entity in ENTITIES}
    for extract in extracts:
        snapshot = {name: dict(rows) for name, rows in tables.items()}
        for entity in ENTITIES:
            rows = extract[entity.name]
            matched_rows = [
                row
                for row in rows
                if all(
                    id is None or id in tables[p.name]
                    for id, p in zip(row[1:], entity.parents)
                )
            ]
            if matched_rows != rows and policy != "quarantine":
                tables = snapshot if policy == "atomic" else tables
                break
            tables[entity.name].update({row[0]: row for row in matched_rows})
    return tables
