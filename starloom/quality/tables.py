"""Data quality audits of the loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.time import timestamp_array
from starloom.model import (
    COMPANIES,
    CONTACTS,
    DEALS,
    LINE_ITEMS,
    PRODUCTS,
    Entity,
    Table,
)
from starloom.operators.foreign_keys import TableReader
from starloom.operators.timelines import list_extract_timestamps
from starloom.operators.upsert import last_write_wins
from starloom.runtime import create_small_df


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every column.

    Each table is scanned once. Unpivoted values keep their type and are tagged only with a column
    index, which keeps rows small in the one large shuffle.
    """
    columns = [(table, column) for table in tables for column in table.columns]

    def unpivot_table(table: Table) -> DataFrame:
        struct_exprs = [
            f"""struct({columns.index((table, column))} AS column_no,
                bigint({column if dtype in ("int", "bigint") else "NULL"}) AS whole,
                double({column if dtype in ("float", "double") else "NULL"}) AS fraction,
                string({column if dtype == "string" else "NULL"}) AS text)"""
            for column, dtype in table.types.items()
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    profile = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("column_no", "whole", "fraction", "text")
        .agg(expr("count(*) AS cells"))
        .selectExpr(
            "*", "whole IS NULL AND fraction IS NULL AND text IS NULL AS is_null"
        )
        .groupBy("column_no")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(cells) FILTER (WHERE is_null) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("max(cells) FILTER (WHERE NOT is_null) AS top_count"),
            expr("max(length(text)) AS max_length"),
        )
    )
    column_lookup = create_small_df(
        profile.sparkSession,
        [(index, table.name, column) for index, (table, column) in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        column_lookup.join(profile, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def find_unreferenced_rows(table_reader: TableReader) -> DataFrame:
    """Return dimension rows that no line item references, directly or through its deal."""

    def join_line_item_usage(entity: Entity) -> DataFrame:
        used_keys = table_reader(LINE_ITEMS.table).select(entity.key).distinct()
        return table_reader(entity.table).join(
            used_keys.selectExpr("*", "true AS used"), entity.key, "left"
        )

    deals = join_line_item_usage(DEALS)

    def join_deal_usage(entity: Entity) -> DataFrame:
        usage = deals.groupBy(entity.key).agg(
            expr("any(used) used"), expr("count(*) deals")
        )
        return table_reader(entity.table).join(usage, entity.key, "left")

    def select_unreferenced(
        entity: Entity, df: DataFrame, deal_count_expr: str
    ) -> DataFrame:
        return df.filter("used IS NULL").selectExpr(
            f"'{entity.table_name}' AS table_name",
            f"{entity.key} AS row_id",
            f"{deal_count_expr} deals",
        )

    unreferenced_dfs = [
        select_unreferenced(e, join_deal_usage(e), "nvl(deals, 0)")
        for e in (CONTACTS, COMPANIES)
    ]
    unreferenced_dfs += [
        select_unreferenced(e, join_line_item_usage(e), "bigint(NULL)")
        for e in (DEALS, PRODUCTS)
    ]
    return reduce(DataFrame.union, unreferenced_dfs)


def find_dimension_mismatches(
    scd1_df: DataFrame, scd2_df: DataFrame, scd3_df: DataFrame
) -> DataFrame:
    """Return products whose current row is missing from a dimension or differs between them."""
    key = PRODUCTS.key
    attributes = PRODUCTS.table.attributes
    attributes_struct = f"struct({', '.join(attributes)})"
    # Include closed versions so that products without an open version are still reported.
    latest_versions = last_write_wins(
        scd2_df.selectExpr(
            key,
            "end_date IS NULL AS is_open",
            "start_date",
            f"{attributes_struct} AS version",
        ),
        [key],
        ["is_open", "start_date"],
    )
    current_rows = (
        scd1_df.selectExpr(key, f"{attributes_struct} AS type1")
        .unionByName(
            latest_versions.selectExpr(key, "IF(is_open, version, NULL) AS type2"), True
        )
        .unionByName(scd3_df.selectExpr(key, f"{attributes_struct} AS type3"), True)
        .groupBy(key)
        .agg(*(expr(f"max(type{n}) AS type{n}") for n in (1, 2, 3)))
        .selectExpr("*", "array_compact(array(type1, type2, type3)) AS found")
    )
    diff_exprs = {
        f"{c}_differs": f"size(array_distinct(found.{c})) > 1" for c in attributes
    }
    return current_rows.filter(
        " OR ".join(["size(found) < 3", *diff_exprs.values()])
    ).selectExpr(
        key,
        *(f"type{n} IS NOT NULL AS in_type{n}" for n in (1, 2, 3)),
        *(f"{condition} AS {name}" for name, condition in diff_exprs.items()),
    )


def find_deleted_products(
    products: DataFrame, snapshots: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return stored products missing from the latest snapshot, with their line item counts."""
    extracts = timestamp_array(list_extract_timestamps(snapshots))
    last_seen = snapshots.groupBy("product_id").agg(
        expr("max(snapshot_ts) AS last_seen")
    )
    line_item_counts = facts.groupBy("product_id").agg(expr("count(*) AS line_items"))
    return (
        products.join(last_seen, "product_id", "left")
        .selectExpr(
            "product_id",
            "last_seen",
            f"size({extracts}) - nvl(array_position({extracts}, last_seen), 0) AS extracts_missed",
        )
        .filter("last_seen IS NULL OR extracts_missed > 0")
        .join(line_item_counts, "product_id", "left")
        .fillna(0, ["line_items"])
    )
