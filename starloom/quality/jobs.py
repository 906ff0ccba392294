"""Data quality jobs that run on a dataset directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    FETCHED_PAGES,
    LINE_ITEMS,
    PAGES,
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
    WAREHOUSE_TABLES,
)
from starloom.plans.warehouse import load_warehouse
from starloom.quality import extracts, tables
from starloom.quality.source import audit_warehouse
from starloom.sources.datasets import read_pages, read_table, read_tables
from starloom.sources.store import open_store


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List responses whose HTTP status is not 200, without reading response bodies."""
    return extracts.find_failed_responses(read_table(spark, data_dir, PAGES))


def check_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed responses, malformed bodies and pagination gaps that need refetching."""
    return extracts.find_page_errors(read_pages(spark, data_dir, FETCHED_PAGES))


def check_required_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records missing a property or association, distinguishing absent keys from nulls."""
    return extracts.find_missing_paths(read_pages(spark, data_dir))


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, prices and quantities that cannot be cast to their column's type."""
    return extracts.find_cast_failures(read_pages(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings over the length limit and report whether each would be truncated or rejected."""
    return extracts.find_length_violations(read_pages(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null ids and ids that are duplicated within an extract."""
    return extracts.find_primary_key_violations(read_pages(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned deals and line items, and report whether the parent arrives later."""
    table_reader = partial(read_table, spark, data_dir)
    return extracts.find_foreign_key_violations(
        read_pages(spark, data_dir), table_reader
    )


def property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track added and dropped properties to detect source schema drift before it breaks a load."""
    return extracts.detect_property_drift(read_table(spark, data_dir, PAGES))


def product_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose loaded product property differs from their product association."""
    return extracts.find_mismatched_product_links(read_pages(spark, data_dir))


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column: nulls, distinct values, skew and text length."""
    return tables.profile_columns(
        {t: read_table(spark, data_dir, t) for t in WAREHOUSE_TABLES}
    )


def unreferenced_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension rows that no line item references, as candidates for cleanup."""
    return tables.find_unreferenced_rows(partial(read_table, spark, data_dir))


def reconcile_product_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are inconsistent across the three separately loaded product dimensions."""
    return tables.find_dimension_mismatches(
        *read_tables(spark, data_dir, PRODUCTS.table, PRODUCT_HISTORY, PRODUCT_PREVIOUS)
    )


def detect_source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products that are no longer in the source, since loads never delete rows."""
    return tables.find_deleted_products(
        *read_tables(
            spark, data_dir, PRODUCTS.table, PRODUCT_SNAPSHOTS, LINE_ITEMS.table
        )
    )


def reconcile_source_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and list objects that are missing or outdated due to rejected extracts."""
    store = open_store(spark, output_dir).ensure(*WAREHOUSE_TABLES, seed_dir=data_dir)
    pages = read_table(spark, data_dir, PAGES)
    load_warehouse(pages, store)
    return audit_warehouse(pages, store.read, open_store(spark, f"{store.root}/audit"))
