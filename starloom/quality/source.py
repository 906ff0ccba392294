"""Reconcile the warehouse with its source to identify objects that need refetching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from starloom.model import ENTITIES, RECORD_ORDER, Entity, Table
from starloom.operators.foreign_keys import TableReader
from starloom.operators.records import select_entity_records, parse_typed_records
from starloom.operators.upsert import classify_upserts, last_write_wins
from starloom.runtime import temporary_table
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import TableStore

STALE_OBJECTS = Table(
    "stale_objects",
    {
        "table_name": "string",
        "row_id": "bigint",
        "snapshot_ts": "timestamp_ntz",
        "problem": "string",
        "differing_columns": "string",
    },
)


def audit_warehouse(
    pages: DataFrame, table_reader: TableReader, report_store: TableStore
) -> DataFrame:
    """Return objects whose latest valid record is not stored, and save them to `report_store`."""
    with temporary_table(
        parse_typed_records(repartition_small_scan(pages), ENTITIES), "entity"
    ) as records:
        stale_dfs = (
            _find_stale_objects(records, entity, table_reader(entity.table))
            for entity in ENTITIES
        )
        return report_store.save(STALE_OBJECTS, reduce(DataFrame.union, stale_dfs))


def _find_stale_objects(
    records: DataFrame, entity: Entity, target_df: DataFrame
) -> DataFrame:
    latest_records = last_write_wins(
        select_entity_records(records, entity), [entity.key], RECORD_ORDER
    )
    columns = sorted(entity.table.attributes)
    diff_exprs = ", ".join(f"IF(old.{c} <=> {c}, NULL, '{c}')" for c in columns)
    return (
        classify_upserts(target_df, latest_records, entity.table)
        .filter("action <> 'unchanged'")
        .selectExpr(
            f"'{entity.table_name}' AS table_name",
            f"{entity.key} AS row_id",
            "snapshot_ts",
            "IF(old IS NULL, 'missing', 'outdated') AS problem",
            f"IF(old IS NULL, NULL, concat_ws(',', {diff_exprs})) AS differing_columns",
        )
    )
