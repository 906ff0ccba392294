"""Demand per product over a sliding seven-day window, from out-of-order line item records.

An extract can include an item created months ago, so no window is ever final and there is no
watermark. Counts are stored in a table instead, and each batch updates only the affected windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from starloom.model import Table
from starloom.runtime import checkpoint
from starloom.sources.store import Folders, TableStore
from starloom.streaming.sink import commit_each_batch
from starloom.streaming.state import LatestRows, compacted, near_keys

WINDOW_DAYS = 7
DEMAND_EVENTS = Table(
    "demand_sightings",
    {"product_id": "bigint", "is_deal": "boolean", "id": "bigint", "day": "date"},
)
EVENT_KEY = ["product_id", "is_deal", "id"]
WEEKLY_DEMAND = Table(
    "weekly_demand",
    {
        "window_start": "timestamp_ntz",
        "product_id": "bigint",
        "line_items": "bigint",
        "deals": "bigint",
        "revision": "int",
    },
)


def weekly_demand(store: TableStore) -> LatestRows:
    return LatestRows(
        store, WEEKLY_DEMAND, ["window_start", "product_id"], ["revision"]
    )


def stream_weekly_demand(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain exact distinct item and deal counts per product in seven-day `created_at` windows.

    DEMAND_EVENTS stores the dates on which each item and deal occurred with a product. When a key
    gets a new date, the batch retracts its previous window counts and recomputes them.
    """
    demand = weekly_demand(store.ensure(DEMAND_EVENTS, WEEKLY_DEMAND))

    def write_batch(batch: DataFrame) -> Folders:
        batch_events = _extract_demand_events(batch)
        stored_events = near_keys(store.read(DEMAND_EVENTS), batch_events, "id")
        unseen_events = batch_events.distinct().join(
            stored_events, DEMAND_EVENTS.columns, "left_anti"
        )
        new_folders = store.write(
            DEMAND_EVENTS, unseen_events.sortWithinPartitions("id")
        )
        new_events = store.read(DEMAND_EVENTS, new_folders)
        prior_events = stored_events.join(new_events, EVENT_KEY, "left_semi")
        deltas = checkpoint(
            _assign_windows(new_events.union(prior_events), sign=1)
            .union(_assign_windows(prior_events, sign=-1))
            .groupBy(demand.key)
            .agg(
                expr("sum(IF(is_deal, 0, sign)) AS new_items"),
                expr("sum(IF(is_deal, sign, 0)) AS new_deals"),
            )
            .filter("new_items + new_deals > 0")
        )
        counts = deltas.join(demand.read(keys=deltas), demand.key, "left").selectExpr(
            *demand.key,
            "nvl(line_items, 0) + new_items AS line_items",
            "nvl(deals, 0) + new_deals AS deals",
            f"{store.version} AS revision",
        )
        event_folders = compacted(
            store, DEMAND_EVENTS, store.folders(DEMAND_EVENTS) + new_folders, "id"
        )
        return {DEMAND_EVENTS: event_folders, WEEKLY_DEMAND: demand.write(counts)}

    return commit_each_batch(records, store, write_batch)


def _extract_demand_events(records: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, false, line_item_id, true, deal_id) AS (is_deal, id)"
    return records.selectExpr(
        "product_id", unpivot_expr, "date(created_at) AS day"
    ).dropna()


def _assign_windows(events: DataFrame, sign: int) -> DataFrame:
    """Emit one row per event key and window, skipping windows the key's previous date covers."""
    gap_days = f"datediff(day, lag(day) OVER (PARTITION BY {', '.join(EVENT_KEY)} ORDER BY day))"
    return (
        events.selectExpr("*", f"least({gap_days}, {WINDOW_DAYS}) AS windows")
        .selectExpr("*", "explode(sequence(0, windows - 1)) AS days_back")
        .selectExpr(
            "CAST(date_sub(day, days_back) AS timestamp_ntz) AS window_start",
            "product_id",
            "is_deal",
            f"{sign} AS sign",
        )
    )
