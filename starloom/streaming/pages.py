"""Streaming jobs for API pages that may be out of order, duplicated or batched arbitrarily.

Duplicates can arrive days apart and late pages must still be processed, so there is no watermark.
The state stores only page keys, never page bodies.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from starloom.model import (
    DEALS,
    ENTITIES,
    PAGE_KEY,
    PAGES,
    RECORD_ORDER,
    Entity,
    Table,
    value_types,
)
from starloom.operators.foreign_keys import find_missing_parents, orphans_flagged
from starloom.operators.pages import decode_pages
from starloom.operators.records import (
    IS_VALID_RECORD,
    filter_by_entities,
    extract_rejects,
    select_entity_records,
    parse_typed_records,
)
from starloom.operators.timelines import list_extract_timestamps
from starloom.plans.load_log import filter_by_extracts
from starloom.plans.quarantine import QUARANTINE, write_quarantine
from starloom.runtime import checkpoint, run_concurrently, temporary_table
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import Folders, TableStore
from starloom.streaming.sink import commit_each_batch
from starloom.streaming.state import LatestRows, append, compacted, near_keys

SOURCE_POSITION_TYPES = {
    "snapshot_ts": "timestamp_ntz",
    "page_no": "bigint",
    "pos": "int",
}
FEEDS = {
    e: Table(f"{e.name}_feed", e.table.types | SOURCE_POSITION_TYPES) for e in ENTITIES
}
ROUTED_PAGES = Table(
    "routed_pages", {column: PAGES.types[column] for column in PAGE_KEY}
)

EXTRACT_STATUS = Table(
    "extract_status",
    {
        "entity": "string",
        "snapshot_ts": "timestamp_ntz",
        "deliveries": "bigint",
        "pages": "bigint",
        "bad_pages": "bigint",
        "late_pages": "bigint",
        "record_count": "bigint",
        "last_landed": "timestamp_ntz",
    },
)
LATE_AFTER = "INTERVAL 1 HOUR"

# Batch-loaded deals are read with a null source position, so any streamed upsert supersedes them.
LIVE_DEALS = Table(DEALS.table_name, DEALS.table.types | SOURCE_POSITION_TYPES)
PENDING_DEALS = Table("waiting_deals", LIVE_DEALS.types)
LANDED_KEYS = {
    p.table: Table(f"landed_{p.name}", {p.key: "bigint"}) for p in DEALS.parents
}


def stream_records(pages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each valid record once to its entity's feed and quarantine the rest.

    Deduplication runs on decoded records, so raw bodies are shuffled only for rejects.
    """
    store.ensure(QUARANTINE, ROUTED_PAGES, *FEEDS.values())

    def quarantine_rejects(records: DataFrame, batch: DataFrame) -> list[str]:
        folders = write_quarantine(extract_rejects(records), batch, store)
        return compacted(store, QUARANTINE, folders, "snapshot_ts")

    def write_batch(batch: DataFrame) -> Folders:
        routed_pages = filter_by_extracts(
            store.read(ROUTED_PAGES), list_extract_timestamps(batch)
        )
        decoded = parse_typed_records(
            repartition_small_scan(batch), ENTITIES
        ).distinct()
        with temporary_table(decoded, "entity") as decoded:
            records = decoded.join(routed_pages, PAGE_KEY, "left_anti")
            new_rows = {
                feed: select_entity_records(records, entity)
                for entity, feed in FEEDS.items()
            }
            new_rows[ROUTED_PAGES] = records.select(PAGE_KEY).distinct()
            writes = {
                table: partial(append, store, table, df)
                for table, df in new_rows.items()
            }
            writes[QUARANTINE] = partial(quarantine_rejects, records, batch)
            return run_concurrently(store.spark, writes)

    return commit_each_batch(filter_by_entities(pages, ENTITIES), store, write_batch)


def stream_extract_status(pages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain one row of counts per entity and extract. Only `deliveries` includes duplicates."""
    unique_pages = (
        decode_pages(pages, parts=["id"])
        .selectExpr(
            *PAGE_KEY,
            "page_fault IS NOT NULL AS is_bad",
            f"landed_at > snapshot_ts + {LATE_AFTER} AS is_late",
            "array_size(results) AS records",
        )
        .dropDuplicates(PAGE_KEY)
    )
    status = (
        pages.select(*PAGE_KEY, "landed_at")
        .unionByName(unique_pages, allowMissingColumns=True)
        .groupBy("entity", "snapshot_ts")
        .agg(
            expr("count(landed_at) AS deliveries"),
            expr("count(is_bad) AS pages"),
            expr("count_if(is_bad) AS bad_pages"),
            expr("count_if(is_late) AS late_pages"),
            expr("nvl(sum(records), 0) AS record_count"),
            expr("max(landed_at) AS last_landed"),
        )
    )

    def write_batch(batch: DataFrame) -> Folders:
        return {EXTRACT_STATUS: store.write(EXTRACT_STATUS, batch)}

    return commit_each_batch(
        status, store.ensure(EXTRACT_STATUS), write_batch
    ).outputMode("complete")


def live_deals(store: TableStore) -> LatestRows:
    return LatestRows(store, LIVE_DEALS, [DEALS.key], RECORD_ORDER)


def stream_deals(pages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert deal records, buffering each one until its contact and company exist.

    Pending records are retried in every batch. Each deal reflects its latest loaded record in
    source order, so a record whose parents arrive late does not overwrite a newer one.
    """
    store.ensure(LIVE_DEALS, PENDING_DEALS, *LANDED_KEYS, *LANDED_KEYS.values())
    deals = live_deals(store)

    def read_parent_keys(
        parent: Table, folders: Folders, lookup_keys: DataFrame
    ) -> DataFrame:
        key_table = LANDED_KEYS[parent]
        keys = (
            store.read(parent)
            .select(parent.key)
            .union(store.read(key_table, folders.get(key_table)))
        )
        return near_keys(keys, lookup_keys, parent.key)

    def append_parent_keys(records: DataFrame, parent: Entity) -> list[str]:
        keys = (
            filter_by_entities(records, [parent])
            .selectExpr(f"row_id AS {parent.key}")
            .distinct()
        )
        new_keys = keys.join(
            read_parent_keys(parent.table, {}, keys), parent.key, "left_anti"
        )
        return append(store, LANDED_KEYS[parent.table], new_keys, parent.key)

    def write_batch(batch: DataFrame) -> Folders:
        decoded = parse_typed_records(
            repartition_small_scan(batch), [*DEALS.parents, DEALS]
        )
        records = checkpoint(
            decoded.drop(*value_types(DEALS.parents)).filter(IS_VALID_RECORD)
        )
        key_writes = {
            LANDED_KEYS[p.table]: partial(append_parent_keys, records, p)
            for p in DEALS.parents
        }
        folders = run_concurrently(store.spark, key_writes)
        candidates = select_entity_records(records, DEALS).unionByName(
            store.read(PENDING_DEALS)
        )
        missing_parents = find_missing_parents(
            candidates,
            DEALS,
            partial(read_parent_keys, folders=folders, lookup_keys=candidates),
        )
        with orphans_flagged(candidates, DEALS, missing_parents) as flagged:
            resolved = flagged.filter("NOT is_orphan")
            orphans = flagged.filter("is_orphan").distinct()
            writes = {
                LIVE_DEALS: partial(deals.write, deals.winners(resolved)),
                PENDING_DEALS: partial(store.write, PENDING_DEALS, orphans),
            }
            return folders | run_concurrently(store.spark, writes)

    return commit_each_batch(pages, store, write_batch)


def deal_status(store: TableStore) -> DataFrame:
    """Return each loaded or pending deal with its foreign keys and `waiting` record count."""
    pending_counts = (
        store.read(PENDING_DEALS).groupBy(DEALS.key).agg(expr("count(*) AS waiting"))
    )
    loaded = live_deals(store).read().selectExpr(*DEALS.table.columns, "true AS loaded")
    return loaded.join(pending_counts, DEALS.key, "full").fillna(
        {"loaded": False, "waiting": 0}
    )
