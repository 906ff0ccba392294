"""Enrich the line item stream with prices from the product snapshot stream."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.money import MONEY, amount, to_money
from starloom.functions.time import seconds_between, timestamp
from starloom.model import LINE_ITEM_ORDER, Table
from starloom.operators.skew import skew_join
from starloom.sources.store import Folders, TableStore
from starloom.streaming.sink import commit_each_batch
from starloom.streaming.state import compacted

MAX_LANDING_GAP = timedelta(days=7)
RECENT_PRICES = Table(
    "recent_prices",
    {
        "snapshot_ts": "timestamp_ntz",
        "product_id": "bigint",
        "price": "float",
        "listed_at": "timestamp_ntz",
    },
)
UNPRICED_LINE_ITEMS = Table(
    "unpriced_line_items",
    {
        "snapshot_ts": "timestamp_ntz",
        "seq": "bigint",
        "line_item_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "landed_at": "timestamp_ntz",
    },
)
PRICED_LINE_ITEMS = Table(
    "priced_line_items", UNPRICED_LINE_ITEMS.types | {"price": "float", "amount": MONEY}
)
# The most recent output folders, used to deduplicate redelivered records.
RECENTLY_PRICED = Table("recently_priced", PRICED_LINE_ITEMS.types)


def stream_priced_line_items(
    records: DataFrame, snapshots: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append each line item record with its product's price from the same day's extract.

    Both streams arrive in `landed_at` order, and either side of a match may arrive first, by up to
    MAX_LANDING_GAP. A row is buffered until the other stream has advanced that far past it.

    Spark's stream-stream join would buffer every record for the whole gap and send a hot product to
    one task. A record matches only one price, so this job buffers just the few unmatched records.
    """
    store.ensure(RECENT_PRICES, UNPRICED_LINE_ITEMS, PRICED_LINE_ITEMS, RECENTLY_PRICED)
    combined = records.select(UNPRICED_LINE_ITEMS.columns).unionByName(
        snapshots.withColumnRenamed("landed_at", "listed_at").select(
            RECENT_PRICES.columns
        ),
        allowMissingColumns=True,
    )
    return commit_each_batch(combined, store, partial(_price_batch, store=store))


def _price_batch(batch: DataFrame, store: TableStore) -> Folders:
    """Process a micro-batch of line items (`landed_at` is set) and prices (`listed_at` is set)."""
    max_landed_at, max_listed_at = batch.selectExpr(
        "max(landed_at)", "max(listed_at)"
    ).first()
    join_keys = ["snapshot_ts", "product_id"]

    batch_prices = (
        batch.filter("listed_at IS NOT NULL").select(RECENT_PRICES.columns).distinct()
    )
    new_prices = batch_prices.join(store.read(RECENT_PRICES), join_keys, "left_anti")
    price_folders = store.append(RECENT_PRICES, new_prices)
    prices = store.read(RECENT_PRICES, price_folders).selectExpr(
        "*", f"{to_money('price')} money"
    )

    items = batch.filter("landed_at IS NOT NULL AND product_id IS NOT NULL")
    candidates = store.read(UNPRICED_LINE_ITEMS).union(
        items.select(UNPRICED_LINE_ITEMS.columns)
    )
    unpriced = candidates.distinct().join(
        store.read(RECENTLY_PRICED), LINE_ITEM_ORDER, "left_anti"
    )
    gap_seconds = seconds_between("landed_at", "listed_at")
    priced = (
        skew_join(unpriced, prices, join_keys, "inner", keys_from=candidates)
        .filter(f"abs({gap_seconds}) <= {MAX_LANDING_GAP.total_seconds()}")
        .selectExpr("*", f"{amount('quantity', 'money')} AS amount")
    )
    unexpired = candidates.filter(_is_recent_expr("landed_at", max_listed_at))
    pending = skew_join(unexpired, prices.select(join_keys), join_keys, "left_anti")
    written = store.write_all(
        {PRICED_LINE_ITEMS: priced, UNPRICED_LINE_ITEMS: pending.distinct()}
    )
    output_folders = written[PRICED_LINE_ITEMS]

    def drop_expired_folders(
        table: Table, folders: list[str], time_col: str
    ) -> list[str]:
        def is_expired(folder: str) -> bool:
            return (
                store.read(table, [folder])
                .filter(_is_recent_expr(time_col, max_landed_at))
                .isEmpty()
            )

        return [*dropwhile(is_expired, folders[:-1]), folders[-1]]

    recent_folders = store.folders(RECENTLY_PRICED) + output_folders
    all_folders = store.folders(PRICED_LINE_ITEMS) + output_folders
    return written | {
        PRICED_LINE_ITEMS: compacted(
            store, PRICED_LINE_ITEMS, all_folders, "snapshot_ts"
        ),
        RECENT_PRICES: drop_expired_folders(RECENT_PRICES, price_folders, "listed_at"),
        RECENTLY_PRICED: drop_expired_folders(
            RECENTLY_PRICED, recent_folders, "landed_at"
        ),
    }


def _is_recent_expr(time_col: str, latest_ts: datetime | None) -> str:
    """Build a filter for rows at most MAX_LANDING_GAP behind `latest_ts`. None keeps all rows."""
    return (
        f"{time_col} >= {timestamp(latest_ts - MAX_LANDING_GAP)}"
        if latest_ts
        else "true"
    )
