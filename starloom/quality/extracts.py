"""Read-only data quality checks on landed pages. Each returns one row per finding.

Duplicate pages are handled by deduplicating the findings, which are much smaller than the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.conversion import to_integer, too_long
from starloom.model import (
    CHILD_ENTITIES,
    ENTITIES,
    LINE_ITEMS,
    MAX_TEXT_LENGTH,
    PAGE_KEY,
    RECORD_KEY,
    RECORD_ORDER,
    Entity,
    value_types,
)
from starloom.operators.foreign_keys import (
    PARENT_KEY,
    TableReader,
    find_late_parents,
    explode_foreign_keys,
)
from starloom.operators.pages import decode_pages, deduplicate_pages, extract_objects
from starloom.operators.records import (
    IS_VALID_RECORD,
    case_by_entity,
    coerce_types,
    first_association,
    flatten,
    missing_paths_expr,
    filter_by_entities,
    parse_typed_records,
)
from starloom.operators.skew import skew_join, with_group_aggregates
from starloom.operators.upsert import last_write_wins
from starloom.runtime import checkpoint, scratch_table


def find_failed_responses(pages: DataFrame) -> DataFrame:
    """Return pages whose HTTP status is null or not 200, without reading response bodies."""
    return pages.filter("NOT status <=> 200").select(*PAGE_KEY, "status").distinct()


def find_page_errors(pages: DataFrame) -> DataFrame:
    """Return pages that are invalid or reference a next page that has not landed.

    A page is identified by the `cursor` it was fetched with, falling back to its page number.
    """
    cursor = "cursor" if "cursor" in pages.columns else "NULL"
    landed_pages = pages.selectExpr(
        "entity",
        "snapshot_ts",
        f"nvl({cursor}, string(page_no)) next_page",
        "true AS has_landed",
    ).distinct()
    pagination_fault = (
        "IF(next_page IS NOT NULL AND has_landed IS NULL, 'next_page_missing', NULL)"
    )
    return (
        decode_pages(pages, parts=["id"])
        .select(*PAGE_KEY, "status", "page_fault", "next_page")
        .distinct()
        .join(landed_pages, ["entity", "snapshot_ts", "next_page"], "left")
        .selectExpr(
            *PAGE_KEY, "status", f"coalesce(page_fault, {pagination_fault}) AS problem"
        )
        .filter("problem IS NOT NULL")
    )


def find_missing_paths(pages: DataFrame) -> DataFrame:
    """Return one row per required property or association missing from a record."""
    return (
        extract_objects(filter_by_entities(pages, ENTITIES))
        .selectExpr(
            *RECORD_KEY, f"explode({missing_paths_expr(ENTITIES)}) AS path", "id"
        )
        .filter("path IS NOT NULL")
        .distinct()
    )


def find_cast_failures(pages: DataFrame) -> DataFrame:
    """Return raw ids, quantities and prices that cannot be cast to their column's type."""
    records = coerce_types(
        flatten(extract_objects(filter_by_entities(pages, ENTITIES)), ENTITIES),
        ENTITIES,
    )
    name_exprs = {
        "row_id": case_by_entity(ENTITIES, lambda entity: f"'{entity.key}'")
    } | {
        column: f"'{column}'"
        for column, dtype in value_types(ENTITIES).items()
        if dtype != "string"
    }
    stack_args = ", ".join(
        f"{name}, IF({c} IS NULL, raw_{c}, NULL)" for c, name in name_exprs.items()
    )
    return (
        records.selectExpr(
            *RECORD_KEY,
            f"stack({len(name_exprs)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter("raw_value IS NOT NULL")
        .distinct()
    )


def find_length_violations(pages: DataFrame) -> DataFrame:
    """Return strings over the length limit, with the load action: `cut` (truncate) or `reject`."""
    columns = [
        column for column, dtype in value_types(ENTITIES).items() if dtype == "string"
    ]
    text_entities = [
        entity for entity in ENTITIES if "string" in entity.table.types.values()
    ]
    stack_args = ", ".join(f"'{column}', raw_{column}" for column in columns)
    return (
        flatten(
            extract_objects(filter_by_entities(pages, text_entities)), text_entities
        )
        .selectExpr(
            *RECORD_KEY, f"stack({len(columns)}, {stack_args}) AS (column_name, text)"
        )
        .filter(f"length(text) > {MAX_TEXT_LENGTH}")
        .selectExpr(
            *RECORD_KEY,
            "column_name",
            "length(text) AS char_count",
            f"IF({too_long('text')}, 'reject', 'cut') AS action",
        )
        .distinct()
    )


def find_primary_key_violations(pages: DataFrame) -> DataFrame:
    """Return records whose id is null or duplicated within an extract, compared numerically."""
    keys = checkpoint(
        extract_objects(filter_by_entities(pages, ENTITIES), parts=["id"])
        .selectExpr(
            *RECORD_KEY, "id IS NULL AS is_null", f"{to_integer('id')} AS object_id"
        )
        .distinct()
    )
    aggregates = {"occurrences": "count(*)", "last": "max(struct(page_no, pos))"}
    duplicate_keys = (
        with_group_aggregates(keys, ["entity", "snapshot_ts", "object_id"], aggregates)
        .filter("occurrences > 1")
        .selectExpr(
            *RECORD_KEY,
            "'repeated_key' AS problem",
            "object_id",
            "occurrences",
            "struct(page_no, pos) = last AS is_last",
        )
    )
    null_keys = keys.filter("is_null").selectExpr(*RECORD_KEY, "'null_key' AS problem")
    return duplicate_keys.unionByName(null_keys, allowMissingColumns=True)


def find_foreign_key_violations(
    pages: DataFrame, table_reader: TableReader
) -> DataFrame:
    """Return foreign keys of valid records whose parent is neither stored nor extracted yet.

    `arrives_ts` is the first later extract that contains the parent, if any.
    """
    fk_columns = [
        field.column for child in CHILD_ENTITIES for field in child.foreign_keys
    ]
    parsed_records = parse_typed_records(pages, ENTITIES).select(
        *RECORD_KEY, "row_id", "fault", *fk_columns
    )
    records = scratch_table(parsed_records, "entity")

    def join_late_parents(child: Entity) -> DataFrame:
        references = explode_foreign_keys(
            filter_by_entities(records, [child]).filter(IS_VALID_RECORD),
            child,
            [*RECORD_KEY, "row_id"],
        )
        return skew_join(
            references,
            find_late_parents(records, child, table_reader),
            PARENT_KEY,
            "inner",
        )

    return (
        reduce(DataFrame.union, map(join_late_parents, CHILD_ENTITIES))
        .filter("arrives_ts IS NULL OR arrives_ts > snapshot_ts")
        .selectExpr(
            *RECORD_KEY, "column_name", "row_id AS object_id", "parent_id", "arrives_ts"
        )
        .distinct()
    )


def detect_property_drift(pages: DataFrame) -> DataFrame:
    """Count records per entity, extract and property, flagging added and dropped properties."""
    # Prepend a null sentinel entry to each record so the same pass also counts the records.
    entries = "concat(array(NULL), nvl(map_entries(properties), array()))"
    counts = (
        extract_objects(deduplicate_pages(pages), parts=["properties"])
        .selectExpr("entity", "snapshot_ts", f"explode({entries}) AS entry")
        .groupBy("entity", "snapshot_ts", expr("entry.key AS property_name"))
        .agg(expr("count(*) AS present"), expr("count(entry.value) AS filled"))
    )
    counts = checkpoint(counts)
    window = "OVER (PARTITION BY entity ORDER BY snapshot_ts)"
    extracts = counts.filter("property_name IS NULL").selectExpr(
        "entity",
        "snapshot_ts",
        "present AS record_count",
        f"lag(snapshot_ts) {window} AS previous_extract",
        f"lead(snapshot_ts) {window} AS next_extract",
        f"lead(present) {window} AS next_record_count",
    )
    window = "OVER (PARTITION BY entity, property_name ORDER BY snapshot_ts)"
    return (
        counts.filter("property_name IS NOT NULL")
        .join(extracts, ["entity", "snapshot_ts"])
        .selectExpr(
            "*",
            f"IF(lag(snapshot_ts) {window} <=> previous_extract, 'kept', 'added') AS drift",
            f"IF(lead(snapshot_ts) {window} <=> next_extract, NULL, 'dropped') AS next_drift",
        )
        .selectExpr(
            "entity",
            """stack(2,
                snapshot_ts, property_name, record_count, present, filled, drift,
                next_extract, property_name, next_record_count, 0L, 0L, next_drift
            ) AS (snapshot_ts, property_name, record_count, present, filled, drift)""",
        )
        .filter("drift IS NOT NULL")
    )


def find_mismatched_product_links(pages: DataFrame) -> DataFrame:
    """Return line items whose product property differs from their first product association.

    Only the latest valid record of each line item is checked.
    """
    linked_product_expr = (
        f"{to_integer(first_association('products'))} AS linked_product_id"
    )
    records = (
        parse_typed_records(pages, [LINE_ITEMS], extra=[linked_product_expr])
        .filter(IS_VALID_RECORD)
        .selectExpr(
            "row_id AS line_item_id", *RECORD_ORDER, "product_id", "linked_product_id"
        )
    )
    return (
        last_write_wins(records, ["line_item_id"], RECORD_ORDER)
        .filter("NOT product_id <=> linked_product_id")
        .drop("page_no", "pos")
    )
