"""Load jobs that run on a dataset directory.

Each job seeds its tables from the dataset, commits to the store in `output_dir` (by default a
new one in shared scratch space) and returns rows read back from that store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    COMPANIES,
    CONTACTS,
    DEALS,
    LINE_ITEM_ORDER,
    LINE_ITEM_RECORDS,
    LINE_ITEMS,
    PAGES,
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCT_STAGING,
    PRODUCTS,
    RECORD_KEY,
    WAREHOUSE_TABLES,
    Entity,
)
from starloom.operators.upsert import winners
from starloom.plans import facts
from starloom.plans.daily import run_daily_loads
from starloom.plans.products import load_product_history, load_product_previous
from starloom.plans.quarantine import QUARANTINE, load_with_quarantine, with_ancestors
from starloom.plans.staging import reload_staging_table
from starloom.plans.warehouse import load_warehouse, union_warehouse_tables
from starloom.runtime import scratch_folder
from starloom.sources.datasets import read_table, read_tables
from starloom.sources.store import open_store


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load four dimensions and the fact table, applying each extract as far as it is valid."""
    store = open_store(spark, output_dir).ensure(*WAREHOUSE_TABLES, seed_dir=data_dir)
    load_warehouse(read_table(spark, data_dir, PAGES), store)
    return union_warehouse_tables(store)


def warehouse_load_atomic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five tables atomically, so that readers always see a consistent snapshot."""
    store = open_store(spark, output_dir).ensure(*WAREHOUSE_TABLES, seed_dir=data_dir)
    load_warehouse(read_table(spark, data_dir, PAGES), store, atomic=True)
    return union_warehouse_tables(store)


def warehouse_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five tables, quarantining and returning bad pages, invalid records and orphans."""
    store = open_store(spark, output_dir).ensure(*WAREHOUSE_TABLES, seed_dir=data_dir)
    load_with_quarantine(read_table(spark, data_dir, PAGES), store)
    return store.read(QUARANTINE).select(*RECORD_KEY, "reason")


def product_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product pages into the version history, refusing invalid extracts."""
    store = open_store(spark, output_dir).ensure(PRODUCT_HISTORY, seed_dir=data_dir)
    load_product_history(read_table(spark, data_dir, PAGES), store)
    return store.read(PRODUCT_HISTORY)


def product_history_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product version history, quarantining bad data instead of refusing its extract."""
    store = open_store(spark, output_dir).ensure(PRODUCT_HISTORY, seed_dir=data_dir)
    load_product_history(read_table(spark, data_dir, PAGES), store, quarantine=True)
    return store.read(PRODUCT_HISTORY)


def product_previous_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product pages into the previous-value dimension, refusing invalid extracts."""
    store = open_store(spark, output_dir).ensure(PRODUCT_PREVIOUS, seed_dir=data_dir)
    load_product_previous(read_table(spark, data_dir, PAGES), store)
    return store.read(PRODUCT_PREVIOUS)


def daily_loads_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three daily loads and return the load status per extract and table."""
    root = output_dir or scratch_folder(spark, "daily")
    log = run_daily_loads(spark, data_dir, root, seed_dir=data_dir)
    return log.select("snapshot_ts", "table_name", "loaded", "rows_after")


def reload_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the product staging table from each extract that passes validation."""
    store = open_store(spark, output_dir).ensure(PRODUCT_STAGING, seed_dir=data_dir)
    reload_staging_table(read_table(spark, data_dir, PAGES), store)
    return store.read(PRODUCT_STAGING)


def _load_entity(
    spark: SparkSession, data_dir: str, output_dir: str | None, entity: Entity
) -> DataFrame:
    tables = [required.table for required in with_ancestors([entity])]
    store = open_store(spark, output_dir).ensure(*tables, seed_dir=data_dir)
    load_with_quarantine(read_table(spark, data_dir, PAGES), store, [entity])
    return store.read(entity.table)


def upsert_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert only the contact dimension from all landed pages."""
    return _load_entity(spark, data_dir, output_dir, CONTACTS)


def upsert_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert only the company dimension from all landed pages."""
    return _load_entity(spark, data_dir, output_dir, COMPANIES)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert only the current-value product dimension from all landed pages."""
    return _load_entity(spark, data_dir, output_dir, PRODUCTS)


def upsert_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each deal into its dimension with its first contact and company, if both exist."""
    return _load_entity(spark, data_dir, output_dir, DEALS)


def upsert_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert line items into the fact table if their deal and product exist."""
    return _load_entity(spark, data_dir, output_dir, LINE_ITEMS)


def fact_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the fact table from weeks of line item records in one job (last write wins)."""
    store = open_store(spark, output_dir)
    store.ensure(facts.FACTS, *facts.FACT_PARENTS, seed_dir=data_dir)
    facts.backfill_facts(read_table(spark, data_dir, LINE_ITEM_RECORDS), store)
    return store.read(facts.FACTS)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each line item, which is what an upsert would write."""
    return winners(
        read_table(spark, data_dir, LINE_ITEM_RECORDS), facts.FACTS, LINE_ITEM_ORDER
    )


def classify_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming line item as an insert, an update or unchanged."""
    return facts.preview_backfill(
        *read_tables(spark, data_dir, LINE_ITEM_RECORDS, facts.FACTS)
    )


def infer_missing_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add placeholder deals and products for line items that arrive before their parents."""
    store = open_store(spark, output_dir).ensure(*facts.FACT_PARENTS, seed_dir=data_dir)
    return facts.add_missing_parents(
        read_table(spark, data_dir, LINE_ITEM_RECORDS), store
    )


def fact_versions_by_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record fact loads for point-in-time reads, and report what each load changed."""
    store = open_store(spark, output_dir).ensure(facts.FACTS, seed_dir=data_dir)
    facts.record_fact_loads(read_table(spark, data_dir, LINE_ITEM_RECORDS), store)
    return facts.summarize_fact_loads(store)
