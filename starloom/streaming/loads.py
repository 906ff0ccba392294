"""Streaming wrapper for the three daily loads.

A micro-batch must contain complete extracts, so publish each extract as one file or by renaming its
finished folder. Extracts that arrive together are applied and committed one by one, oldest first.
The load log skips duplicate extracts and rejects out-of-order ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.plans.load_log import LoadOutcome
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import TableStore
from starloom.streaming.sink import for_each_batch


def stream_extracts(
    pages: DataFrame,
    store: TableStore,
    load_fn: Callable[..., list[LoadOutcome]],
    extracts_per_commit: int | None = 1,
) -> DataStreamWriter:
    """Stream pages into `load_warehouse`, `load_product_history` or `load_product_previous`.

    To catch up on a long backlog with one rewrite per table, set `extracts_per_commit` to None.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_fn(
            repartition_small_scan(batch),
            store,
            extracts_per_commit=extracts_per_commit,
        )

    return for_each_batch(pages, store, process_batch)
