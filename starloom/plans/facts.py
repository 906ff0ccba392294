"""Fact table loads from line item records that are already flattened and typed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.time import in_timestamps, timestamp
from starloom.model import LINE_ITEM_ORDER, LINE_ITEM_RECORDS, LINE_ITEMS, Table
from starloom.operators.foreign_keys import (
    PARENT_KEY,
    explode_foreign_keys,
    find_missing_parents,
    orphans_flagged,
)
from starloom.operators.skew import build_hot_group_predicate, skew_join
from starloom.operators.timelines import find_new_or_grown_extracts
from starloom.operators.upsert import classify_upserts, last_write_wins, upsert
from starloom.plans.load_log import filter_by_extracts
from starloom.plans.upserts import write_upserted
from starloom.runtime import run_concurrently, temporary_table
from starloom.sources.store import TableStore

FACTS = LINE_ITEMS.table
FACT_PARENTS = [parent.table for parent in LINE_ITEMS.parents]

ORPHAN_RECORDS = Table("orphan_line_items", LINE_ITEM_RECORDS.types)
INFERRED_PARENTS = Table(
    "inferred_parents",
    {
        "parent_table": "string",
        "parent_id": "bigint",
        "first_seen": "timestamp_ntz",
        "line_items": "bigint",
    },
)
FACT_LOADS = Table(
    "fact_loads",
    FACTS.types
    | {"action": "string", "quantity_change": "bigint", "snapshot_ts": "timestamp_ntz"},
    partition_by=("snapshot_ts",),
)


def backfill_facts(records: DataFrame, store: TableStore) -> None:
    """Upsert any number of extracts into the fact table in a single rewrite.

    Records whose deal or product is missing go to ORPHAN_RECORDS and do not supersede an item's
    earlier records. This operation is idempotent.
    """
    store.ensure(FACTS, ORPHAN_RECORDS, *FACT_PARENTS)
    missing_parents = find_missing_parents(records, LINE_ITEMS, store.read)
    with orphans_flagged(records, LINE_ITEMS, missing_parents) as flagged:
        matched = flagged.filter("NOT is_orphan")
        orphans = flagged.filter("is_orphan").distinct()
        new_orphans = orphans.join(
            store.read(ORPHAN_RECORDS), LINE_ITEM_ORDER, "left_anti"
        )
        writes = {
            FACTS: partial(write_upserted, matched, FACTS, LINE_ITEM_ORDER, store),
            ORPHAN_RECORDS: partial(store.append, ORPHAN_RECORDS, new_orphans),
        }
        store.commit(run_concurrently(store.spark, writes))


def preview_backfill(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the upsert action for each item's latest record and how many records it supersedes."""
    deduplicated = records.select(*FACTS.columns, *LINE_ITEM_ORDER).distinct()
    latest = last_write_wins(
        deduplicated, [FACTS.key], LINE_ITEM_ORDER, "count(*) - 1 AS superseded"
    )
    change_flags = [
        f"IF(old IS NULL, NULL, NOT old.{c} <=> {c}) AS {c.removesuffix('_id')}_changed"
        for c in FACTS.attributes
    ]
    return classify_upserts(facts, latest, FACTS).selectExpr(
        FACTS.key, "action", *change_flags, "superseded"
    )


def add_missing_parents(records: DataFrame, store: TableStore) -> DataFrame:
    """Insert a null-filled placeholder row for each referenced deal or product that is missing.

    The real values overwrite the placeholder when they arrive. Returns the placeholders added.
    """
    store.ensure(*FACT_PARENTS)
    table_names = ", ".join(f"'{e.name}', '{e.table_name}'" for e in LINE_ITEMS.parents)
    with temporary_table(
        find_missing_parents(records, LINE_ITEMS, store.read)
    ) as missing_parents:
        tables = {
            parent.table: store.read(parent.table).unionByName(
                missing_parents.filter(f"parent = '{parent.name}'").selectExpr(
                    f"parent_id {parent.key}"
                ),
                allowMissingColumns=True,
            )
            for parent in LINE_ITEMS.parents
        }
        foreign_keys = explode_foreign_keys(
            records, LINE_ITEMS, keep=[FACTS.key, "snapshot_ts"]
        )
        tables[INFERRED_PARENTS] = (
            skew_join(foreign_keys, missing_parents, PARENT_KEY, "left_semi")
            .groupBy(
                expr(f"decode(parent, {table_names}) AS parent_table"), "parent_id"
            )
            .agg(
                expr("min(snapshot_ts) AS first_seen"),
                expr(f"count(DISTINCT {FACTS.key}) AS line_items"),
            )
        )
        store.commit(store.write_all(tables))
    return store.read(INFERRED_PARENTS)


def record_fact_loads(records: DataFrame, store: TableStore) -> None:
    """Record each new extract as an incremental load, without rewriting the base fact table.

    A load has one row per item in its extract, so retaining every state takes no more storage
    than the extracts themselves. Read a state with `facts_as_of`. If an extract or some of its rows
    arrive late, that load and all later ones are recomputed as if the data had arrived on time.
    """
    store.ensure(FACTS, FACT_LOADS)
    known_counts = {
        datetime.fromisoformat(ts): n
        for ts, n in store.progress.get("extract_sizes", [])
    }
    pending = find_new_or_grown_extracts(records, known_counts)
    if not pending:
        return
    is_unaffected = f"snapshot_ts < {timestamp(min(pending))}"
    valid_folders = store.folders(FACT_LOADS)
    stale_folders = []
    while (
        valid_folders
        and not store.read(FACT_LOADS, valid_folders[-1:])
        .filter(f"NOT {is_unaffected}")
        .isEmpty()
    ):
        stale_folders.append(valid_folders.pop())
    prior_loads = store.read(FACT_LOADS, stale_folders)

    incoming = filter_by_extracts(records, pending).select(
        *FACTS.columns, *LINE_ITEM_ORDER
    )
    to_replay = prior_loads.filter(
        f"NOT {is_unaffected} AND NOT {in_timestamps('snapshot_ts', pending)}"
    )
    # Repartition by item so that the deduplication and the window share one shuffle.
    states = (
        _deduplicate_hot_items(incoming)
        .unionByName(
            to_replay.select(*FACTS.columns, "snapshot_ts"), allowMissingColumns=True
        )
        .unionByName(
            facts_as_of(store, min(pending) - datetime.resolution),
            allowMissingColumns=True,
        )
        .repartition(FACTS.key)
    )
    values_expr = f"struct({', '.join(FACTS.attributes)})"
    # Each item's window has its stored row (null timestamp, sorts first) and one row per extract.
    compared = (
        _latest_per_extract(states)
        .selectExpr(
            "*",
            f"lag({values_expr}) OVER (PARTITION BY {FACTS.key} ORDER BY snapshot_ts) old",
        )
        .filter("snapshot_ts IS NOT NULL")
        .selectExpr(
            "* EXCEPT (old, seq)",
            f"old = {values_expr} AS is_same",
            "nvl(quantity, 0L) - nvl(old.quantity, 0L) AS quantity_change",
        )
    )
    unaffected_loads = prior_loads.filter(is_unaffected).selectExpr(
        "* EXCEPT (action)",
        "decode(action, 'unchanged', true, 'update', false) AS is_same",
    )
    # The write needs rows sorted by extract. Sort before adding the `action` string to save memory.
    loads = (
        compared.unionByName(unaffected_loads)
        .sortWithinPartitions("snapshot_ts")
        .selectExpr(
            "*",
            "decode(is_same, true, 'unchanged', false, 'update', 'insert') AS action",
        )
    )
    store.commit(
        {FACT_LOADS: valid_folders + store.write(FACT_LOADS, loads)},
        extract_sizes=[
            [extract.isoformat(), count]
            for extract, count in (known_counts | pending).items()
        ],
    )


def _latest_per_extract(records: DataFrame) -> DataFrame:
    return last_write_wins(records, [FACTS.key, "snapshot_ts"], ["seq"])


def _deduplicate_hot_items(records: DataFrame) -> DataFrame:
    """Keep only the latest record per extract for hot keys that would overload a single task."""
    is_hot = build_hot_group_predicate(records, [FACTS.key])
    if not is_hot:
        return records
    return records.filter(f"NOT {is_hot}").unionByName(
        _latest_per_extract(records.filter(is_hot))
    )


def facts_as_of(store: TableStore, as_of: datetime | None = None) -> DataFrame:
    """Return the fact table after the recorded loads up to and including `as_of` (default: all)."""
    if not store.folders(FACT_LOADS):
        return store.read(FACTS)
    changes = store.read(FACT_LOADS).filter("action <> 'unchanged'")
    if as_of:
        changes = changes.filter(f"snapshot_ts <= {timestamp(as_of)}")
    return upsert(store.read(FACTS), changes, FACTS, ["snapshot_ts"])


def summarize_fact_loads(store: TableStore) -> DataFrame:
    """Return each recorded load's counts by action and the resulting row count and total quantity."""
    baseline = store.read(FACTS).selectExpr(
        "'insert' action", "nvl(quantity, 0L) quantity_change"
    )
    # The window is unpartitioned, but the running totals only process one row per load.
    running_window = "OVER (ORDER BY snapshot_ts)"
    return (
        store.read(FACT_LOADS)
        .unionByName(baseline, allowMissingColumns=True)
        .groupBy("snapshot_ts")
        .agg(
            expr("count_if(action = 'insert') AS inserted"),
            expr("count_if(action = 'update') AS updated"),
            expr("count_if(action = 'unchanged') AS unchanged"),
            expr("sum(quantity_change) AS quantity_change"),
        )
        .selectExpr(
            "* EXCEPT (quantity_change)",
            f"sum(inserted) {running_window} AS row_count",
            f"sum(quantity_change) {running_window} AS total_quantity",
        )
        .filter("snapshot_ts IS NOT NULL")
    )
