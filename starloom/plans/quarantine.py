"""Warehouse load that quarantines invalid pages and records and loads the rest."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame

from starloom.model import ENTITIES, RECORD_KEY, Entity, Table
from starloom.operators.foreign_keys import (
    assign_orphan_faults,
    find_late_parents,
    orphans_flagged,
)
from starloom.operators.pages import group_rejects_by_page, with_raw_content
from starloom.operators.records import (
    filter_by_entities,
    extract_rejects,
    parse_typed_records,
)
from starloom.plans.upserts import write_entity
from starloom.runtime import run_concurrently, temporary_table
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import TableStore

QUARANTINE = Table(
    "quarantine",
    {
        "entity": "string",
        "snapshot_ts": "timestamp_ntz",
        "page_no": "bigint",
        "pos": "int",
        "reason": "string",
        "status": "int",
        "content": "string",
    },
)


def write_quarantine(
    rejects: DataFrame, pages: DataFrame, store: TableStore
) -> list[str]:
    """Append rejects and their raw content from `pages` to the quarantine, without committing."""
    with temporary_table(group_rejects_by_page(rejects)) as rejects_by_page:
        return store.append(QUARANTINE, with_raw_content(rejects_by_page, pages))


def with_ancestors(entities: Sequence[Entity]) -> list[Entity]:
    """Return the entities and their direct and transitive parents, in load order."""
    required = set(entities)
    for entity in reversed(ENTITIES):
        if entity in required:
            required.update(entity.parents)
    return [entity for entity in ENTITIES if entity in required]


def load_with_quarantine(
    pages: DataFrame, store: TableStore, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Upsert all the extracts in `pages` into the tables of `entities`, in one commit.

    Bad pages, invalid records and orphans are quarantined with their reason and raw content. A
    quarantined record cannot satisfy a foreign key and is not retried. The latest valid record
    per key wins, so `pages` must extend to the newest extract already loaded. This operation is
    idempotent.
    """
    required = with_ancestors(entities)
    store.ensure(QUARANTINE, *(entity.table for entity in required))
    with ExitStack() as stack:
        parsed = parse_typed_records(
            repartition_small_scan(filter_by_entities(pages, required)), required
        )
        candidates = parsed.join(store.read(QUARANTINE), RECORD_KEY, "left_anti")
        records = stack.enter_context(temporary_table(candidates, "entity"))
        validated = {
            entity: filter_by_entities(records, [entity]) for entity in required
        }
        # Validate parents first, so that orphan status cascades to their children.
        for child in (entity for entity in required if entity.parents):
            related_records = reduce(
                DataFrame.union, (validated[e] for e in [child, *child.parents])
            )
            late_parents = find_late_parents(related_records, child, store.read)
            flagged = stack.enter_context(
                orphans_flagged(validated[child], child, late_parents)
            )
            validated[child] = assign_orphan_faults(flagged)
        rejects = extract_rejects(
            reduce(DataFrame.union, (validated[entity] for entity in entities))
        )
        writes = {
            e.table: partial(write_entity, validated[e], e, store) for e in entities
        }
        writes[QUARANTINE] = partial(
            write_quarantine, rejects, filter_by_entities(pages, entities), store
        )
        store.commit(run_concurrently(store.spark, writes))
