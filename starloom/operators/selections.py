"""Extract properties and associations of landed objects that have no warehouse column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.functions.conversion import to_integer
from starloom.model import RECORD_KEY, RECORD_ORDER, Entity
from starloom.operators.pages import deduplicate_pages, extract_objects
from starloom.operators.records import (
    IS_VALID_RECORD,
    case_by_entity,
    association_ids,
    filter_by_entities,
    parse_typed_records,
)
from starloom.operators.upsert import last_write_wins


def describe_objects(objects: DataFrame) -> DataFrame:
    """Return each object's record key, raw id, property count and association count."""
    link_count_expr = "aggregate(map_values(associations), 0, (n, a) -> n + nvl(array_size(a.results), 0))"
    return objects.selectExpr(
        *RECORD_KEY,
        "id",
        "nvl(array_size(map_keys(properties)), 0) AS property_count",
        f"nvl({link_count_expr}, 0) AS link_count",
    )


def extract_properties(
    pages: DataFrame, entity: Entity, property_names: Sequence[str]
) -> DataFrame:
    """Return one row for each requested property present on an object, with its raw value."""
    return (
        extract_objects(
            deduplicate_pages(filter_by_entities(pages, [entity])),
            parts=["id", "properties"],
        )
        .selectExpr(
            *RECORD_ORDER,
            "id",
            "explode(properties) AS (property_name, property_value)",
        )
        .filter(col("property_name").isin(*property_names))
        .select(*RECORD_ORDER, "property_name", "id", "property_value")
    )


def get_latest_associations(
    pages: DataFrame, association_types: Mapping[Entity, Sequence[str]]
) -> DataFrame:
    """Return all associations of the given types from each object's latest valid record.

    Every distinct linked id gets a row, with its first position in the list and occurrence count.
    """

    def build_associations_expr(entity: Entity) -> str:
        structs = [
            f"struct('{kind}' AS kind, {association_ids(kind)} AS ids)"
            for kind in association_types[entity]
        ]
        return f"array({', '.join(structs)})"

    records = (
        parse_typed_records(
            pages,
            list(association_types),
            extra=[
                f"{case_by_entity(association_types, build_associations_expr)} AS lists"
            ],
        )
        .filter(IS_VALID_RECORD)
        .selectExpr("entity", "row_id AS object_id", *RECORD_ORDER, "lists")
    )
    return (
        last_write_wins(records, ["entity", "object_id"], RECORD_ORDER)
        .selectExpr("entity", "object_id", "inline(lists)")
        .selectExpr(
            "entity", "object_id", "kind", "posexplode(ids) AS (link_pos, text)"
        )
        .selectExpr("*", f"{to_integer('text')} AS linked_id")
        .filter("linked_id IS NOT NULL")
        .groupBy("entity", "object_id", "kind", "linked_id")
        .agg(expr("min(link_pos) AS link_pos"), expr("count(*) AS mentions"))
    )
