"""Foreign key validation across multiple extracts at once.

References are aggregated by parent before the lookup, which reduces a hot parent key to a few rows
and avoids joining the many valid parents back to the records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.model import Entity, Table
from starloom.operators.records import IS_VALID_RECORD, filter_by_entities
from starloom.operators.skew import skew_join
from starloom.runtime import fits_broadcast, temporary_table

TableReader = Callable[[Table], DataFrame]

# A parent is identified by its entity name and id.
PARENT_KEY = ["parent", "parent_id"]


def get_primary_keys(entities: Sequence[Entity], read_table: TableReader) -> DataFrame:
    """Return the stored primary keys of the given entities as `entity` and `row_id`."""
    key_dfs = [
        read_table(e.table).selectExpr(f"'{e.name}' entity", f"{e.key} row_id")
        for e in entities
    ]
    return reduce(DataFrame.union, key_dfs)


def explode_foreign_keys(
    rows: DataFrame, child: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null foreign key, with `column_name`, `parent` and `parent_id`."""
    stack_args = [
        f"'{f.column}', '{f.parent.name}', {f.column}" for f in child.foreign_keys
    ]
    return rows.selectExpr(
        *keep,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent, parent_id)",
    ).filter("parent_id IS NOT NULL")


def _get_parent_occurrences(records: DataFrame, child: Entity) -> DataFrame:
    """Return the extract timestamp of each parent occurrence in the valid records.

    `needed` is set for a reference from `child`, and `listed` for the parent's own record.
    """
    is_child = f"entity = '{child.name}'"
    reference_args = [
        f"'{field.parent.name}', IF({is_child}, {field.column}, NULL), snapshot_ts, NULL"
        for field in child.foreign_keys
    ]
    parent_args = f"entity, IF({is_child}, NULL, row_id), NULL, snapshot_ts"
    stack_expr = (
        f"stack({len(reference_args) + 1}, {', '.join(reference_args)}, {parent_args})"
    )
    return (
        filter_by_entities(records.filter(IS_VALID_RECORD), [child, *child.parents])
        .selectExpr(f"{stack_expr} AS (parent, parent_id, needed, listed)")
        .filter("parent_id IS NOT NULL")
    )


def _exclude_stored_parents(
    parents: DataFrame, child: Entity, read_table: TableReader
) -> DataFrame:
    return parents.join(
        get_primary_keys(child.parents, read_table).toDF(*PARENT_KEY),
        PARENT_KEY,
        "left_anti",
    )


def find_unstored_parents(
    records: DataFrame, child: Entity, read_table: TableReader
) -> DataFrame:
    """Find parents that are referenced by valid `child` records but are not stored.

    `needed_in` lists the extracts that reference the parent, and `listed_in` lists those that
    contain a valid record for it.
    """
    return (
        _exclude_stored_parents(
            _get_parent_occurrences(records, child).distinct(), child, read_table
        )
        .groupBy(PARENT_KEY)
        .agg(
            expr("collect_list(needed) AS needed_in"),
            expr("collect_list(listed) listed_in"),
        )
        .filter("size(needed_in) > 0")
    )


def find_late_parents(
    records: DataFrame, child: Entity, read_table: TableReader
) -> DataFrame:
    """Find parents that a valid `child` record references before they are available.

    A stored parent is always available. Any other is available from `arrives_ts`: the timestamp of
    the first extract with a valid record for it, or null if there is none.
    """
    late_parents = (
        _get_parent_occurrences(records, child)
        .groupBy(PARENT_KEY)
        .agg(expr("min(needed) AS needed"), expr("min(listed) AS arrives_ts"))
        .filter("needed IS NOT NULL AND nvl(arrives_ts > needed, true)")
    )
    return _exclude_stored_parents(late_parents.drop("needed"), child, read_table)


def find_missing_parents(
    rows: DataFrame, child: Entity, read_table: TableReader
) -> DataFrame:
    """Find unstored parents referenced by one table's rows, in the `find_late_parents` schema."""
    missing = _exclude_stored_parents(
        explode_foreign_keys(rows, child).select(PARENT_KEY).distinct(),
        child,
        read_table,
    )
    return missing.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS arrives_ts")


@contextmanager
def orphans_flagged(
    rows: DataFrame, child: Entity, late: DataFrame
) -> Iterator[DataFrame]:
    """Yield `rows` with `is_orphan`, true if a `late` parent had not arrived by the row's extract.

    Run actions on the result inside the `with` block. The late parents are materialized first to
    check whether they can be broadcast. Usually they can, and `rows` is not shuffled. Otherwise the
    result is materialized too, so that `rows` is shuffled only once.
    """
    with temporary_table(late) as parents:
        result_context = nullcontext if fits_broadcast(parents) else temporary_table
        with result_context(_flag_orphans(rows, child, parents)) as flagged:
            yield flagged


def _flag_orphans(rows: DataFrame, child: Entity, late: DataFrame) -> DataFrame:
    joined, orphan_conditions = rows, []
    for field in child.foreign_keys:
        arrival_column = f"wait_for_{field.column}"
        parents = late.filter(f"parent = '{field.parent.name}'").selectExpr(
            f"parent_id AS {field.column}", f"struct(arrives_ts) AS {arrival_column}"
        )
        joined = skew_join(joined, parents, field.column, keys_from=rows)
        orphan_conditions.append(
            f"({arrival_column} IS NOT NULL AND nvl({arrival_column}.arrives_ts > snapshot_ts, true))"
        )
    return joined.selectExpr(
        *rows.columns, f"{' OR '.join(orphan_conditions)} AS is_orphan"
    )


def assign_orphan_faults(flagged: DataFrame) -> DataFrame:
    """Set `fault` to `orphan` for otherwise valid orphan records, and drop `is_orphan`."""
    return flagged.selectExpr(
        "* EXCEPT (fault, is_orphan)",
        f"IF({IS_VALID_RECORD} AND is_orphan, 'orphan', fault) AS fault",
    )
