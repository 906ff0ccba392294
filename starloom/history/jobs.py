"""Dimension jobs that run on a dataset directory.

Jobs that modify a table commit it to the store in `output_dir` (by default a new store in shared
scratch space) and return the committed table. The input dataset is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.time import month_starts, utc_now, timestamp
from starloom.history import analysis
from starloom.model import (
    DEALS,
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCT_SNAPSHOTS,
    PRODUCT_STAGING,
    PRODUCTS,
    VALIDITY_COLUMNS,
    Table,
)
from starloom.operators import scd2, scd3, timelines
from starloom.operators.intervals import get_versions_as_of
from starloom.operators.records import select_entity_records, parse_typed_records
from starloom.operators.upsert import last_write_wins
from starloom.plans.products import (
    WITHDRAWN_VERSIONS,
    merge_product_history,
    roll_back_product_history,
)
from starloom.runtime import create_small_df
from starloom.sources.datasets import (
    read_pages,
    read_table,
    read_tables,
    fingerprint_table,
)
from starloom.sources.store import open_store

DEFAULT_RUN_TIME = datetime(2024, 2, 29)
DEFAULT_ROLLBACK_TIME = datetime(2024, 1, 1)
DEFAULT_REPAIR_TIME = datetime(2024, 2, 29, 6, 30)
DEFAULT_CATALOG_TIMES = tuple(month_starts(date(2023, 1, 1), date(2024, 3, 1)))
DEFAULT_PRICE_MONTHS = tuple(month_starts(date(2023, 1, 1), date(2024, 2, 1)))

DEAL_HISTORY = Table("deal_history", DEALS.table.types | VALIDITY_COLUMNS)
PRODUCT_LIFETIMES = Table(
    "product_lifetimes",
    PRODUCTS.table.types | VALIDITY_COLUMNS | {"end_reason": "string"},
)
PRODUCT_CHANGES = Table(
    "product_changes",
    {"snapshot_ts": "timestamp_ntz", "product_id": "bigint", "operation": "string"}
    | {
        f"{prefix}{f.column}": f.type
        for f in PRODUCTS.fields
        for prefix in ("old_", "")
    },
    partition_by=("snapshot_ts",),
)


def _merge_staged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    standard: bool,
) -> DataFrame:
    store = open_store(spark, output_dir).ensure(PRODUCT_HISTORY, seed_dir=data_dir)
    merge_product_history(
        read_table(spark, data_dir, PRODUCT_STAGING), store, run_time, standard
    )
    return store.read(PRODUCT_HISTORY)


def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge staged products into the SCD2 history, closing and inserting versions at `run_time`."""
    return _merge_staged(spark, data_dir, output_dir, run_time, standard=False)


def scd2_merge_standard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run a standard SCD2 merge, which also records reverts and changes to or from null."""
    return _merge_staged(spark, data_dir, output_dir, run_time, standard=True)


def scd2_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per staged product whether the merge closes a version, inserts one, or drops the row."""
    history, staged = read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCT_STAGING)
    return scd2.preview_merge(history, staged, PRODUCTS.table)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product versions that have no end date."""
    return scd2.get_open_versions(read_table(spark, data_dir, PRODUCT_HISTORY))


def changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open versions that merging the staged products would close."""
    history, staged = read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCT_STAGING)
    return scd2.find_changed_versions(history, staged, PRODUCTS.table)


def unseen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged products that a merge would insert as new versions."""
    history, staged = read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCT_STAGING)
    return scd2.find_new_versions(staged, history, PRODUCTS.table)


def scd2_close(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Show the existing versions as they would be after a merge, excluding inserts."""
    history, staged = read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCT_STAGING)
    return scd2.close_versions(history, staged, PRODUCTS.table, run_time)


def scd2_new_versions(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Show the versions that a merge would insert, with their surrogate keys and start dates."""
    history, staged = read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCT_STAGING)
    return scd2.new_versions(history, staged, PRODUCTS.table, run_time)


def scd2_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the SCD2 history in one job, as if the archived snapshots were merged daily."""
    history = scd2.replay(
        read_table(spark, data_dir, PRODUCT_SNAPSHOTS), PRODUCTS.table
    )
    return open_store(spark, output_dir).save(PRODUCT_HISTORY, history)


def scd2_replay_with_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD2 history from snapshots, also closing a version when its product is deleted."""
    feed = timelines.diff_snapshots(
        read_table(spark, data_dir, PRODUCT_SNAPSHOTS), PRODUCTS.table
    )
    versions = timelines.versions_from_changes(feed, PRODUCTS.table)
    return open_store(spark, output_dir).save(PRODUCT_LIFETIMES, versions)


def scd2_late_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history including late-arriving rows, and list the affected versions."""
    corrected = scd2_replay(spark, data_dir, output_dir)
    return analysis.late_corrections(
        corrected, read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    )


def scd2_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_ROLLBACK_TIME,
) -> DataFrame:
    """Roll back all history loads after `run_time`. The previous commit remains readable."""
    store = open_store(spark, output_dir).ensure(PRODUCT_HISTORY, seed_dir=data_dir)
    roll_back_product_history(store, run_time)
    return store.read(PRODUCT_HISTORY)


def product_history_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restore_to: datetime = DEFAULT_ROLLBACK_TIME,
    run_time: datetime | None = DEFAULT_REPAIR_TIME,
) -> DataFrame:
    """Roll back bad history loads and merge the corrected extract, never reusing surrogate keys."""
    run_time = run_time or utc_now()
    if run_time <= restore_to:
        raise ValueError(
            "The corrected extract must be merged after the time that is restored"
        )
    store = open_store(spark, output_dir).ensure(PRODUCT_HISTORY, seed_dir=data_dir)
    roll_back_product_history(store, restore_to)
    repaired = scd2_merge(spark, data_dir, store.root, run_time)
    state_expr = f"IF(start_date > {timestamp(restore_to)}, 'new', 'kept') AS state"
    withdrawn = store.read(WITHDRAWN_VERSIONS).selectExpr("'withdrawn'", "*")
    return repaired.selectExpr(state_expr, "*").union(withdrawn)


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history for gaps, overlaps, and products with an all-null or no open version."""
    return analysis.audit_intervals(read_table(spark, data_dir, PRODUCT_HISTORY))


def init_previous_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the SCD3 dimension that an initial load of the staged products would produce."""
    return scd3.init_previous_columns(
        read_table(spark, data_dir, PRODUCT_STAGING), PRODUCTS.table
    )


def scd3_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge staged products into the SCD3 dimension, skipping batches already applied."""
    store = open_store(spark, output_dir).ensure(PRODUCT_PREVIOUS, seed_dir=data_dir)
    staged = read_table(spark, data_dir, PRODUCT_STAGING)
    fingerprint = fingerprint_table(staged)
    applied = store.progress.get("merged_stagings", [])
    if fingerprint not in applied:
        merged = scd3.merge(store.read(PRODUCT_PREVIOUS), staged, PRODUCTS.table)
        folders = store.write(PRODUCT_PREVIOUS, merged)
        store.commit(
            {PRODUCT_PREVIOUS: folders}, merged_stagings=[*applied, fingerprint]
        )
    return store.read(PRODUCT_PREVIOUS)


def scd3_merge_on_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the snapshots to the SCD3 dimension, updating previous values only on a change."""
    store = open_store(spark, output_dir).ensure(PRODUCT_PREVIOUS, seed_dir=data_dir)
    snapshots = read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    # Reprocessed snapshots end in the same last change, so there is no need to track applied ones.
    merged = scd3.replay(
        store.read(PRODUCT_PREVIOUS), snapshots, PRODUCTS.table, on_change=True
    )
    return store.save(PRODUCT_PREVIOUS, merged)


def scd3_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the SCD3 dimension in one job, as if the snapshots were merged daily."""
    empty = create_small_df(spark, [], PRODUCT_PREVIOUS.schema)
    dimension = scd3.replay(
        empty, read_table(spark, data_dir, PRODUCT_SNAPSHOTS), PRODUCTS.table
    )
    return open_store(spark, output_dir).save(PRODUCT_PREVIOUS, dimension)


def deal_link_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track changes to each deal's contact and company, which an overwrite would lose."""
    records = select_entity_records(
        parse_typed_records(read_pages(spark, data_dir), [DEALS]), DEALS
    )
    snapshots = last_write_wins(records, [DEALS.key, "snapshot_ts"], ["page_no", "pos"])
    versions = timelines.find_value_runs(snapshots, DEALS.table)
    return open_store(spark, output_dir).save(DEAL_HISTORY, versions)


def product_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert full daily snapshots to inserts, updates and deletes, partitioned by snapshot."""
    feed = timelines.diff_snapshots(
        read_table(spark, data_dir, PRODUCT_SNAPSHOTS), PRODUCTS.table
    )
    old_columns = [
        f"old.{column} AS old_{column}" for column in PRODUCTS.table.attributes
    ]
    return open_store(spark, output_dir).save(
        PRODUCT_CHANGES, feed.selectExpr("*", *old_columns, "new.*")
    )


def catalog_as_of(
    spark: SparkSession,
    data_dir: str,
    times: Sequence[datetime] = DEFAULT_CATALOG_TIMES,
) -> DataFrame:
    """Reconstruct the product catalog as of each of the given times."""
    catalog = get_versions_as_of(
        read_table(spark, data_dir, PRODUCT_HISTORY), PRODUCTS.key, times
    )
    return catalog.select(
        "as_of", PRODUCTS.key, "surrogate_key", *PRODUCTS.table.attributes
    )


def hybrid_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each product version with its previous and current values (SCD type 6)."""
    return analysis.build_hybrid_dimension(
        *read_tables(spark, data_dir, PRODUCT_HISTORY, PRODUCTS.table)
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into periods of constant price."""
    return analysis.constant_price_periods(read_table(spark, data_dir, PRODUCT_HISTORY))


def monthly_average_price(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[datetime] = DEFAULT_PRICE_MONTHS,
) -> DataFrame:
    """Compute each product's time-weighted average list price per month."""
    return analysis.time_weighted_prices(
        read_table(spark, data_dir, PRODUCT_HISTORY), months
    )
