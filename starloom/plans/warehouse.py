"""Load the pages of five entities into four dimension tables and a fact table.

The result is equivalent to loading the extracts sequentially, but a backlog is parsed and validated
in one pass, and each table is rewritten once for all of its accepted extracts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from starloom.functions.time import in_timestamps
from starloom.model import (
    CHILD_ENTITIES,
    ENTITIES,
    VALUE_COLUMNS,
    WAREHOUSE_TABLES,
    Entity,
    Table,
)
from starloom.operators.foreign_keys import find_unstored_parents
from starloom.operators.records import (
    IS_VALID_RECORD,
    STRUCTURAL_FAULTS,
    case_by_entity,
    extract_rejects,
    parse_typed_records,
)
from starloom.plans.load_log import (
    FaultCounts,
    LoadLog,
    LoadOutcome,
    RowCounts,
    batch_extracts,
    count_faults,
    format_faults,
    filter_by_extracts,
)
from starloom.plans.upserts import write_entity
from starloom.runtime import (
    checkpoint,
    run_in_background,
    run_concurrently,
    temporary_table,
)
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import TableStore

# Rejection reason per extract and entity, or None if the entity's table is loaded.
LoadDecisions = Mapping[datetime, Mapping[Entity, str | None]]


def load_warehouse(
    pages: DataFrame,
    store: TableStore,
    *,
    atomic: bool = False,
    extracts_per_commit: int | None = None,
    retry_refused: bool = False,
) -> list[LoadOutcome]:
    """Load the extracts in `pages` into the warehouse in `store`, oldest first.

    An invalid page or a missing required path rejects the whole extract. Otherwise, tables load in
    dependency order, stopping at the first with an invalid record or a foreign key violation. With
    `atomic`, any of these errors rejects the whole extract, and all five tables commit together.

    Already processed extracts are skipped, so an interrupted call is safe to rerun.
    Returns the new outcomes; each rejection is also logged as a warning.
    """
    store.undo_unfinished()
    store.ensure(*WAREHOUSE_TABLES)
    log = LoadLog(store)
    extracts = log.pending_pages(pages, ENTITIES, retry_refused)
    if not extracts:
        return []

    outcomes = []
    commit = store.commit if atomic else store.commit_in_order
    parsed_records = parse_typed_records(
        repartition_small_scan(filter_by_extracts(pages, extracts)), ENTITIES
    )
    with temporary_table(parsed_records, "entity") as records:
        decisions = _validate_extracts(
            records, store, extracts, log.overtaken(extracts), atomic
        )
        existing_tables = {table: store.read(table) for table in WAREHOUSE_TABLES}
        loaded_keys = _loaded_keys(records, decisions)
        row_counts_future = run_in_background(
            store.spark, partial(RowCounts.of_keys, existing_tables, loaded_keys)
        )
        for batch in batch_extracts(extracts, extracts_per_commit):
            table_paths = _write_tables(
                records, store, {e: decisions[e] for e in batch}
            )
            batch_outcomes = [
                row_counts_future.result().outcome(extract, entity.table, reason)
                for extract in batch
                for entity, reason in decisions[extract].items()
            ]
            commit(table_paths, **log.extended(batch_outcomes))
            outcomes += batch_outcomes
    return outcomes


def union_warehouse_tables(store: TableStore) -> DataFrame:
    """Union the five tables, returning `table_name`, the key as `row_id`, and all other columns."""
    table_dfs = [
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", *table.attributes
        )
        for table in WAREHOUSE_TABLES
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return union_df.selectExpr("table_name", "row_id", *VALUE_COLUMNS)


def _get_rejection_reasons(
    faults: FaultCounts, atomic: bool
) -> dict[Entity, str | None]:
    """Return each entity's rejection reason for one extract, or None if it is accepted."""
    reason = format_faults(
        {k: n for k, n in faults.items() if atomic or k[1] in STRUCTURAL_FAULTS}
    )
    reasons = {}
    for entity in ENTITIES:
        reason = reason or format_faults(
            {k: n for k, n in faults.items() if k[0] == entity.name}
        )
        reasons[entity] = reason
    return reasons


def _get_accepted_extracts(decisions: LoadDecisions, entity: Entity) -> list[datetime]:
    return [
        extract for extract, reasons in decisions.items() if reasons[entity] is None
    ]


def _is_accepted_expr(
    decisions: LoadDecisions, entity_expr: str = "entity", ts_expr: str = "snapshot_ts"
) -> str:
    """Build a SQL predicate testing whether `entity_expr` is accepted in extract `ts_expr`."""
    return case_by_entity(
        ENTITIES,
        lambda e: in_timestamps(ts_expr, _get_accepted_extracts(decisions, e)),
        entity_expr,
    )


def _validate_extracts(
    records: DataFrame,
    store: TableStore,
    extracts: Sequence[datetime],
    superseded: Mapping[datetime, str],
    atomic: bool,
) -> LoadDecisions:
    """Determine which tables to load for each extract.

    Whether a parent exists depends on which earlier extracts were loaded. Rejecting an extract can
    only add orphans, so start from the record-level faults and add foreign key violations until no
    accepted record is orphaned. Each iteration checks only parents missing from the warehouse.
    """
    faults_future = run_in_background(
        store.spark, partial(count_faults, extract_rejects(records))
    )
    missing_parent_dfs = [
        find_unstored_parents(records, child, store.read).selectExpr(
            f"'{child.name}' AS entity", "*"
        )
        for child in CHILD_ENTITIES
    ]
    missing_parents = checkpoint(reduce(DataFrame.union, missing_parent_dfs))
    faults = faults_future.result()
    while True:
        decisions = {
            extract: _get_rejection_reasons(faults[extract], atomic)
            for extract in extracts
        }
        decisions |= {
            e: dict.fromkeys(ENTITIES, reason) for e, reason in superseded.items()
        }
        is_parent_loaded = f"listed <= snapshot_ts AND {_is_accepted_expr(decisions, 'parent', 'listed')}"
        violations = (
            missing_parents.selectExpr("*", "explode(needed_in) AS snapshot_ts")
            .filter(
                f"{_is_accepted_expr(decisions)} AND NOT exists(listed_in, listed -> {is_parent_loaded})"
            )
            .groupBy("snapshot_ts", "entity", "parent")
            .count()
            .collect()
        )
        if not violations:
            return decisions
        for extract, entity, parent, count in violations:
            faults[extract][entity, f"unknown {parent}"] = count


def _loaded_keys(records: DataFrame, decisions: LoadDecisions) -> DataFrame:
    """Return the keys loaded by each extract, used to compute row counts."""
    table_name = case_by_entity(ENTITIES, lambda entity: f"'{entity.table_name}'")
    accepted_records = records.filter(
        f"{IS_VALID_RECORD} AND {_is_accepted_expr(decisions)}"
    )
    return accepted_records.selectExpr(
        f"{table_name} AS table_name", "row_id", "snapshot_ts"
    )


def _write_tables(
    records: DataFrame, store: TableStore, decisions: LoadDecisions
) -> dict[Table, list[str]]:
    """Write each table with an accepted extract and return the uncommitted paths in load order."""
    write_tasks = {
        entity.table: partial(
            write_entity, filter_by_extracts(records, accepted), entity, store
        )
        for entity in ENTITIES
        if (accepted := _get_accepted_extracts(decisions, entity))
    }
    return run_concurrently(store.spark, write_tasks)
