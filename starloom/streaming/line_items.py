"""Streaming jobs for line item records that may be out of order, duplicated or batched arbitrarily.

Late records are never dropped, so the state is as large as the fact table. It is stored in Parquet
tables and accessed through joins, which Spark can rebalance when a key is skewed. Each batch reads
only the affected key ranges and writes only the changed rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.model import LINE_ITEM_ORDER, LINE_ITEMS, Table
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.store import Folders, TableStore
from starloom.streaming.sink import commit_each_batch
from starloom.streaming.state import LatestRows

# Batch-loaded facts are read with a null source position, so any incoming record supersedes them.
LIVE_FACTS = Table(
    LINE_ITEMS.table_name,
    LINE_ITEMS.table.types | {"snapshot_ts": "timestamp_ntz", "seq": "bigint"},
)
PRODUCT_UNITS = Table(
    "product_units",
    {
        "product_id": "bigint",
        "line_items": "bigint",
        "units": "bigint",
        "revision": "int",
    },
)


def live_facts(store: TableStore) -> LatestRows:
    return LatestRows(store, LIVE_FACTS, [LINE_ITEMS.key], LINE_ITEM_ORDER)


def stream_facts(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert records into the fact table. A late record never overwrites a newer one."""
    facts = live_facts(store.ensure(LIVE_FACTS))

    def write_batch(batch: DataFrame) -> Folders:
        return {LIVE_FACTS: facts.write(facts.winners(batch))}

    return commit_each_batch(records, store, write_batch)


def product_units(store: TableStore) -> DataFrame:
    """Return the current item and unit totals for each product with at least one line item."""
    return _unit_totals(store).read().filter("line_items > 0").drop("revision")


def stream_product_units(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain item and unit totals per product, retracting the old values of updated items."""
    facts = live_facts(store.ensure(LIVE_FACTS))
    totals = _unit_totals(store)
    if not store.has(PRODUCT_UNITS):
        initial_totals = _sum_units(_unit_deltas(facts.read()), store.version)
        store.commit({PRODUCT_UNITS: totals.write(initial_totals)})

    def write_batch(batch: DataFrame) -> Folders:
        existing = facts.read(keys=batch)
        # Nulls sort first within a struct, so records with no existing row also pass the filter.
        upserts = checkpoint(
            facts.winners(batch)
            .join(
                existing.selectExpr(LINE_ITEMS.key, "struct(*) AS old"),
                LINE_ITEMS.key,
                "left",
            )
            .filter("struct(snapshot_ts, seq) > struct(old.snapshot_ts, old.seq)")
        )
        replaced = upserts.filter("old IS NOT NULL").select("old.*")
        deltas = _unit_deltas(upserts).union(_unit_deltas(replaced, sign=-1))
        old_totals = totals.read(keys=deltas).drop("revision")
        writes = {
            LIVE_FACTS: partial(facts.write, upserts),
            PRODUCT_UNITS: partial(
                totals.write, _sum_units(old_totals.union(deltas), store.version)
            ),
        }
        return run_concurrently(store.spark, writes)

    return commit_each_batch(records, store, write_batch)


def _unit_totals(store: TableStore) -> LatestRows:
    """Return the totals table. A product with no items left keeps a zero row as a tombstone."""
    return LatestRows(store, PRODUCT_UNITS, ["product_id"], ["revision"])


def _unit_deltas(items: DataFrame, sign: int = 1) -> DataFrame:
    return items.filter("product_id IS NOT NULL").selectExpr(
        "product_id", f"{sign}L AS line_items", f"{sign}L * nvl(quantity, 0) AS units"
    )


def _sum_units(deltas: DataFrame, revision: int) -> DataFrame:
    return (
        deltas.groupBy("product_id")
        .agg(expr("sum(line_items) AS line_items"), expr("sum(units) AS units"))
        .withColumn("revision", lit(revision))
    )
