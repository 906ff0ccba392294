"""Reporting jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.money import MONEY
from starloom.functions.time import in_timestamps
from starloom.model import (
    CONTACTS,
    DEALS,
    LINE_ITEM_RECORDS,
    LINE_ITEMS,
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCTS,
    WAREHOUSE_TABLES,
    Table,
    value_types,
)
from starloom.operators.timelines import find_new_or_grown_extracts
from starloom.reports import baskets, cohorts, revenue, sketches
from starloom.sources.datasets import read_table, read_tables
from starloom.sources.store import open_store

SALES_TABLES = (LINE_ITEMS.table, DEALS.table, PRODUCTS.table)
WIDE_LINE_ITEMS = Table(
    "line_items_wide",
    LINE_ITEMS.table.types
    | value_types([DEALS, CONTACTS])
    | {
        "company_name": "string",
        "product_name": "string",
        "price": "float",
        "amount": MONEY,
    },
)


def line_items_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the fact table and its four dimensions into one table for reporting tools."""
    wide_df = revenue.denormalize_line_items(
        *read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    )
    return open_store(spark, output_dir).save(WIDE_LINE_ITEMS, wide_df)


def deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line item count, total units and total value of each deal."""
    return revenue.totals_by_deal(*read_tables(spark, data_dir, *SALES_TABLES))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by company, by contact, by both and in total."""
    return revenue.revenue_by_account(*read_tables(spark, data_dir, *SALES_TABLES))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them from top earners to the long tail."""
    return revenue.classify_products_by_revenue(
        *read_tables(spark, data_dir, PRODUCTS.table, LINE_ITEMS.table)
    )


def top_products_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's top three products by revenue."""
    return revenue.top_products(*read_tables(spark, data_dir, *SALES_TABLES))


def line_item_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product version's key and price as of each line item's creation time."""
    return revenue.join_product_versions(
        *read_tables(spark, data_dir, LINE_ITEM_RECORDS, PRODUCT_HISTORY)
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by month how overwriting prices restates historical revenue."""
    return revenue.restated_revenue(
        *read_tables(
            spark, data_dir, LINE_ITEM_RECORDS, PRODUCT_HISTORY, PRODUCTS.table
        )
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue impact of the latest load's price changes, based on recorded units."""
    previous_values, facts = read_tables(
        spark, data_dir, PRODUCT_PREVIOUS, LINE_ITEMS.table
    )
    return revenue.repricing_impact(previous_values, facts)


def company_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into cohorts by first purchase month and compute monthly retention."""
    return cohorts.compute_retention(
        *read_tables(spark, data_dir, LINE_ITEM_RECORDS, DEALS.table)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in deals and compute their lift."""
    return baskets.find_product_pairs(read_table(spark, data_dir, LINE_ITEMS.table))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that are frequently sold in the same deal."""
    return baskets.find_product_bundles(read_table(spark, data_dir, LINE_ITEMS.table))


def approx_extract_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-extract and cumulative distinct key counts.

    An extract's sketches are rebuilt if its row count has grown.
    """
    table = sketches.KEY_SKETCHES
    store = open_store(spark, output_dir).ensure(table)
    records = read_table(spark, data_dir, LINE_ITEM_RECORDS)
    stored_sketches = store.read(table)
    row_counts = dict(stored_sketches.select("snapshot_ts", "row_count").collect())
    needs_refresh = in_timestamps(
        "snapshot_ts", find_new_or_grown_extracts(records, row_counts)
    )
    updated_sketches = stored_sketches.filter(f"NOT {needs_refresh}").unionByName(
        sketches.build_key_sketches(records.filter(needs_refresh))
    )
    return sketches.estimate_key_cardinalities(store.save(table, updated_sketches))


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of deal value, per company and overall."""
    return sketches.estimate_deal_value_quantiles(
        *read_tables(spark, data_dir, *SALES_TABLES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products in each extract without keeping a count for every product."""
    return sketches.find_hot_products(read_table(spark, data_dir, LINE_ITEM_RECORDS))
