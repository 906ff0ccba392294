"""Write the next version of a table using SCD Type 1 upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.model import RECORD_ORDER, Entity, Table
from starloom.operators.records import select_entity_records
from starloom.operators.upsert import get_untouched_rows, winners
from starloom.sources.store import TableStore


def write_upserted(
    batch: DataFrame, table: Table, order: Sequence[str], store: TableStore
) -> list[str]:
    """Rewrite the full table with `batch` upserted and return the directories to commit.

    Writing the batch first computes it only once and gives Spark accurate size statistics. If its
    keys can be broadcast, the existing rows are copied without a shuffle.
    """
    batch_paths = store.write(table, winners(batch, table, order))
    untouched_rows = get_untouched_rows(
        store.read(table), store.read(table, batch_paths), table
    )
    return store.write(table, untouched_rows) + batch_paths


def write_entity(records: DataFrame, entity: Entity, store: TableStore) -> list[str]:
    """Upsert the valid records of one entity using `write_upserted`."""
    return write_upserted(
        select_entity_records(records, entity), entity.table, RECORD_ORDER, store
    )
