"""Product dimension loads: version history (SCD Type 2) and previous values (SCD Type 3).

Each load needs its own store, and therefore has its own staging table and log. This lets the
loads run concurrently, and an extract refused by one does not affect the other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.time import in_timestamps, utc_now, timestamp
from starloom.model import PRODUCT_HISTORY, PRODUCT_PREVIOUS, PRODUCTS, Table
from starloom.operators import scd2, scd3
from starloom.operators.records import filter_by_entities
from starloom.plans.load_log import (
    LoadLog,
    LoadOutcome,
    RowCounts,
    batch_extracts,
    filter_by_extracts,
)
from starloom.plans.quarantine import QUARANTINE, write_quarantine
from starloom.plans.staging import StagedExtracts
from starloom.runtime import run_in_background
from starloom.sources.store import TableStore

WITHDRAWN_VERSIONS = Table("withdrawn_versions", PRODUCT_HISTORY.types)

# Merges the products from the accepted extracts into a dimension and writes it. Returns its
# folders (unchanged if no extract was accepted) and its row count after each extract.
MergeWriter = Callable[
    [DataFrame, Sequence[datetime], TableStore], tuple[list[str], RowCounts]
]


def load_product_history(
    pages: DataFrame,
    store: TableStore,
    *,
    run_time: datetime | None = None,
    quarantine: bool = False,
    extracts_per_commit: int | None = None,
    retry_refused: bool = False,
) -> list[LoadOutcome]:
    """Load the pending extracts in `pages` into the product version history, oldest first.

    Versions start and end at their extract's `snapshot_ts`, or at `run_time` if one is given for a
    single extract. An invalid extract is refused entirely. With `quarantine`, its invalid pages and
    records are quarantined instead and the rest is loaded.
    """
    log = LoadLog(store)
    extracts = log.pending_pages(pages, [PRODUCTS], retry_refused)
    if run_time and len(extracts) > 1:
        raise ValueError(
            f"A run time fits one extract, but {len(extracts)} are waiting"
        )
    merge_writer = partial(_write_history, run_time=run_time)
    return _load(
        pages,
        extracts,
        log,
        PRODUCT_HISTORY,
        merge_writer,
        extracts_per_commit,
        quarantine,
    )


def merge_product_history(
    staged: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    standard: bool = False,
) -> None:
    """Merge one staged extract into the history in one commit, at `run_time` (default: now)."""
    store.save(
        PRODUCT_HISTORY, _merged_history(staged, store, run_time or utc_now(), standard)
    )


def roll_back_product_history(store: TableStore, cutoff: datetime) -> None:
    """Roll back loads after `cutoff` and drop their extracts from the log so they can be reloaded.

    Their versions move to WITHDRAWN_VERSIONS, and their surrogate keys are never reused.
    """
    history = store.read(PRODUCT_HISTORY)
    withdrawn = history.filter(f"start_date > {timestamp(cutoff)}")
    max_key = withdrawn.selectExpr(
        f"greatest(max(surrogate_key), {_get_max_withdrawn_key(store)})"
    ).first()[0]
    folders = {
        PRODUCT_HISTORY: store.write(PRODUCT_HISTORY, scd2.rollback(history, cutoff)),
        WITHDRAWN_VERSIONS: store.append(WITHDRAWN_VERSIONS, withdrawn),
    }
    store.commit(
        folders, highest_withdrawn_key=max_key, **LoadLog(store).truncated(cutoff)
    )


def _get_max_withdrawn_key(store: TableStore) -> int:
    return store.progress.get("highest_withdrawn_key", 0)


def _merged_history(
    staged: DataFrame, store: TableStore, run_time: datetime, standard: bool = False
) -> DataFrame:
    history = store.read(PRODUCT_HISTORY)
    return scd2.merge(
        history,
        staged,
        PRODUCTS.table,
        run_time,
        standard,
        _get_max_withdrawn_key(store),
    )


def load_product_previous(
    pages: DataFrame,
    store: TableStore,
    *,
    quarantine: bool = False,
    extracts_per_commit: int | None = None,
    retry_refused: bool = False,
) -> list[LoadOutcome]:
    """Load the pending extracts in `pages` into the previous-value dimension, oldest first.

    A redelivered extract is skipped, since applying it twice would overwrite the real
    previous values. Invalid data is handled as in `load_product_history`.
    """
    log = LoadLog(store)
    extracts = log.pending_pages(pages, [PRODUCTS], retry_refused)
    merge_writer = _write_previous_values
    return _load(
        pages,
        extracts,
        log,
        PRODUCT_PREVIOUS,
        merge_writer,
        extracts_per_commit,
        quarantine,
    )


def load_previous_from_snapshots(
    snapshots: DataFrame, store: TableStore, *, extracts_per_commit: int | None = None
) -> list[LoadOutcome]:
    """Load the previous-value dimension from archived snapshots, already typed and validated."""
    table = PRODUCT_PREVIOUS
    log = LoadLog(store.ensure(table))
    extracts = log.pending(snapshots)
    refused = log.overtaken(extracts)
    outcomes = []
    for batch in batch_extracts(extracts, extracts_per_commit):
        accepted = [extract for extract in batch if extract not in refused]
        folders, counts = _write_previous_values(
            filter_by_extracts(snapshots, accepted), accepted, store
        )
        batch_outcomes = [
            counts.outcome(extract, table, refused.get(extract)) for extract in batch
        ]
        store.commit({table: folders}, **log.extended(batch_outcomes))
        outcomes += batch_outcomes
    return outcomes


def _load(
    pages: DataFrame,
    extracts: Sequence[datetime],
    log: LoadLog,
    table: Table,
    merge_writer: MergeWriter,
    extracts_per_commit: int | None,
    quarantine: bool,
) -> list[LoadOutcome]:
    store = log.store.ensure(table)
    if not extracts:
        return []
    stale = log.overtaken(extracts)
    pages = filter_by_entities(pages, [PRODUCTS])
    staged = StagedExtracts(pages, [e for e in extracts if e not in stale], store)
    refused = stale if quarantine else stale | staged.refusals

    outcomes = []
    for batch in batch_extracts(extracts, extracts_per_commit):
        accepted = [e for e in batch if e in staged.sizes and e not in refused]
        for extract in accepted:
            staged.replace_staging(extract)
        merged_folders, counts = merge_writer(
            staged.listings(accepted), accepted, store
        )
        folders = {table: merged_folders}
        if quarantine:
            rejects = staged.rejects(batch)
            folders[QUARANTINE] = write_quarantine(
                rejects, filter_by_extracts(pages, batch), store
            )
        batch_outcomes = [
            counts.outcome(extract, table, refused.get(extract)) for extract in batch
        ]
        store.commit(folders, **log.extended(batch_outcomes))
        outcomes += batch_outcomes
    return outcomes


def _write_history(
    listed: DataFrame,
    extracts: Sequence[datetime],
    store: TableStore,
    run_time: datetime | None = None,
) -> tuple[list[str], RowCounts]:
    table = PRODUCT_HISTORY
    existing = store.read(table)
    folders = store.folders(table)
    if len(extracts) > 1:
        folders = store.write(
            table,
            scd2.replay(
                listed, PRODUCTS.table, existing, _get_max_withdrawn_key(store)
            ),
        )
    elif extracts:
        folders = store.write(
            table, _merged_history(listed, store, run_time or extracts[0])
        )
    deltas = store.read(table, folders).selectExpr(
        f"'{table.name}' AS table_name",
        f"IF({in_timestamps('start_date', extracts)}, start_date, NULL) AS snapshot_ts",
        "1 AS added",
    )
    return folders, RowCounts(deltas)


def _write_previous_values(
    listed: DataFrame, extracts: Sequence[datetime], store: TableStore
) -> tuple[list[str], RowCounts]:
    table = PRODUCT_PREVIOUS
    existing = store.read(table)
    folders = store.folders(table)
    keys = listed.selectExpr(
        f"'{table.name}' table_name", f"{table.key} row_id", "snapshot_ts"
    )
    counts_future = run_in_background(
        store.spark, partial(RowCounts.of_keys, {table: existing}, keys)
    )
    if extracts:
        folders = store.write(table, scd3.replay(existing, listed, PRODUCTS.table))
    return folders, counts_future.result()
