"""Flatten CRM objects into typed rows and validate them.

All entities share one DataFrame, so that pages are read and decoded only once. It contains the
record key (entity, snapshot_ts, page_no, pos), the id as `row_id`, the non-key columns of every
entity's table (null for other entities) and `fault`, the first of these that applies:

    bad_status, bad_body    the page is invalid; the row represents the whole page
    missing_path            a property's key is absent, or an association has no element
    null_key                the id is null or absent
    bad_value               an id, quantity or price fails type conversion
    too_long                a string exceeds the column length, ignoring trailing spaces

A record without a fault is *valid*. Null values are allowed, except for the id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from starloom.functions.conversion import convert, too_long
from starloom.model import RECORD_KEY, RECORD_ORDER, Entity, Field, value_types
from starloom.operators.pages import PAGE_LEVEL_POS, explode_results

IS_VALID_RECORD = f"(fault IS NULL AND pos <> {PAGE_LEVEL_POS})"

# Faults that stop an extract from being flattened at all, as opposed to faults in its values.
STRUCTURAL_FAULTS = frozenset({"bad_status", "bad_body", "missing_path"})


def association_ids(association_type: str) -> str:
    """Build an expression for an object's raw association ids of one type, in source order."""
    return f"associations['{association_type}'].results.id"


def first_association(association_type: str) -> str:
    """Build an expression for the raw id of the first associated object, by position."""
    return f"get({association_ids(association_type)}, 0)"


def source_text(field: Field) -> str:
    """Build an expression for a field's raw string value in the source object."""
    if field.from_association:
        return first_association(field.from_association)
    return f"properties['{field.from_property}']"


def is_path_missing(field: Field) -> str:
    """Build a predicate for objects that lack the field's path. A null value counts as present."""
    if field.from_association:
        is_present = f"array_size(associations['{field.from_association}'].results) > 0"
    else:
        is_present = f"map_contains_key(properties, '{field.from_property}')"
    return f"NOT coalesce({is_present}, false)"


def case_by_entity(
    entities: Iterable[Entity],
    build_expr: Callable[[Entity], str],
    entity_column: str = "entity",
) -> str:
    """Build a CASE expression on `entity_column`, with one branch per entity."""
    branches = " ".join(
        f"WHEN '{entity.name}' THEN {build_expr(entity)}" for entity in entities
    )
    return f"CASE {entity_column} {branches} END"


def entity_predicate(entities: Iterable[Entity]) -> str:
    return "entity IN (" + ", ".join(f"'{entity.name}'" for entity in entities) + ")"


def filter_by_entities(df: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Filter pages or records to the given entities. On a landing folder this prunes partitions."""
    return df.filter(entity_predicate(entities))


def missing_paths_expr(entities: Iterable[Entity]) -> str:
    """Build an array with one element per entity field: its path if missing, otherwise null."""

    def build_paths_expr(entity: Entity) -> str:
        path_exprs = [
            f"IF({is_path_missing(field)}, '{field.path}', NULL)"
            for field in entity.fields
        ]
        return f"array({', '.join(path_exprs)})"

    return case_by_entity(entities, build_paths_expr)


def flatten(objects: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add each warehouse column's raw string as `raw_<column>`, and the `missing_path` flag."""
    source_exprs: dict[str, dict[Entity, str]] = {}
    for entity in entities:
        for field in entity.fields:
            source_exprs.setdefault(field.column, {})[entity] = source_text(field)
    # `exists` also breaks whole-stage codegen here. Fused with the conversions that follow, the
    # generated method would be too large for the JVM to compile and would run at half the speed.
    has_missing_path = (
        f"exists({missing_paths_expr(entities)}, path -> path IS NOT NULL)"
    )
    return objects.selectExpr(
        "*",
        "id AS raw_row_id",
        *(
            f"{case_by_entity(exprs, exprs.get)} AS raw_{column}"
            for column, exprs in source_exprs.items()
        ),
        f"{has_missing_path} AS missing_path",
    )


def coerce_types(flattened: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add the typed columns and `fault` to flattened objects."""
    column_types = {"row_id": "bigint"} | value_types(entities)
    string_columns = [
        column for column, data_type in column_types.items() if data_type == "string"
    ]
    bad_value_conditions = [
        f"(raw_{c} IS NOT NULL AND {c} IS NULL)"
        for c in column_types
        if c not in string_columns
    ]
    too_long_conditions = [too_long(f"raw_{column}") for column in string_columns] or [
        "false"
    ]
    return flattened.selectExpr(
        "*",
        *(
            f"{convert(f'raw_{column}', data_type)} AS {column}"
            for column, data_type in column_types.items()
        ),
    ).selectExpr(
        "*",
        f"""CASE WHEN pos = {PAGE_LEVEL_POS} THEN page_fault
                 WHEN missing_path THEN 'missing_path'
                 WHEN raw_row_id IS NULL THEN 'null_key'
                 WHEN {" OR ".join(bad_value_conditions)} THEN 'bad_value'
                 WHEN {" OR ".join(too_long_conditions)} THEN 'too_long' END AS fault""",
    )


def parse_typed_records(
    pages: DataFrame, entities: Sequence[Entity], extra: Sequence[str] = ()
) -> DataFrame:
    """Parse the entities' pages into typed records. `extra` adds expressions on the raw object."""
    objects = explode_results(filter_by_entities(pages, entities))
    return coerce_types(flatten(objects, entities), entities).selectExpr(
        *RECORD_KEY, "row_id", *value_types(entities), "fault", *extra
    )


def select_entity_records(
    records: DataFrame, entity: Entity, extra: Sequence[str] = ()
) -> DataFrame:
    """Select one entity's valid records in its table schema, plus the source order columns."""
    return records.filter(f"entity = '{entity.name}' AND {IS_VALID_RECORD}").selectExpr(
        f"row_id AS {entity.key}", *entity.table.attributes, *RECORD_ORDER, *extra
    )


def extract_rejects(records: DataFrame) -> DataFrame:
    """Return the record key and rejection `reason` for each invalid page or record."""
    return records.filter("fault IS NOT NULL").selectExpr(
        *RECORD_KEY, "fault AS reason"
    )
