"""Log of load outcomes per extract, committed together with the tables it describes."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import attrgetter, gt
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.time import in_timestamps
from starloom.model import Entity, Table
from starloom.operators.records import entity_predicate
from starloom.operators.timelines import list_extract_timestamps
from starloom.runtime import create_small_df, temporary_table
from starloom.sources.store import TableStore

logger = logging.getLogger(__name__)

RUN_LOG = Table(
    "run_log",
    {
        "snapshot_ts": "timestamp_ntz",
        "table_name": "string",
        "cause": "string",
        "rows_after": "bigint",
        "loaded": "boolean",
    },
)

# Number of occurrences of each (entity, fault) in one extract.
FaultCounts = dict[tuple[str, str], int]
# An extract's page count, max page number and latest landing time. Empty if it has no pages.
PageStats = list[int | str]


class LoadOutcome(NamedTuple):
    """The result of loading one extract into one table. `cause` is the refusal reason, if any."""

    snapshot_ts: datetime
    table_name: str
    cause: str | None
    rows_after: int

    @property
    def loaded(self) -> bool:
        return self.cause is None


class LoadLog:
    """Tracks a store's load outcomes so that each extract is applied once and in order.

    Also tracks each extract's page stats for the load. An extract that only has pages of other
    entities is *empty*: it is logged as loaded, but does not make older extracts stale, and
    becomes pending again once pages for the load arrive.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self._landed: dict[datetime, PageStats] = {}

    @property
    def outcomes(self) -> list[LoadOutcome]:
        entries = self.store.progress.get("outcomes", [])
        return [LoadOutcome(datetime.fromisoformat(ts), *rest) for ts, *rest in entries]

    @property
    def _tallies(self) -> dict[datetime, PageStats]:
        entries = self.store.progress.get("tallies", {})
        return {datetime.fromisoformat(ts): stats for ts, stats in entries.items()}

    def pending(self, df: DataFrame) -> list[datetime]:
        """Return the unprocessed extracts in `df`, oldest first."""
        return list_extract_timestamps(
            df, skip={outcome.snapshot_ts for outcome in self.outcomes}
        )

    def pending_pages(
        self, pages: DataFrame, entities: Sequence[Entity], retry_refused: bool = False
    ) -> list[datetime]:
        """Return the pending extracts for `entities`, warning about late pages in processed ones.

        With `retry_refused`, also return refused extracts unless a later load has made them stale.
        """
        self._landed, logged_stats = _collect_page_stats(pages, entities), self._tallies
        processed = {outcome.snapshot_ts for outcome in self.outcomes}
        if retry_refused:
            refused = {
                outcome.snapshot_ts for outcome in self.outcomes if not outcome.loaded
            }
            processed -= refused - self.overtaken(refused).keys()
        pending_extracts = []
        for extract, current_stats in sorted(self._landed.items()):
            previous_stats = logged_stats.get(extract, current_stats)
            if extract not in processed or (current_stats and not previous_stats):
                pending_extracts.append(extract)
            elif any(map(gt, current_stats, previous_stats)):
                logger.warning(
                    "Extract %s has gained pages since it was dealt with", extract
                )
        return pending_extracts

    def overtaken(self, extracts: Iterable[datetime]) -> dict[datetime, str]:
        """Map each stale extract (older than one already loaded) to its refusal reason."""
        loaded = {
            o.snapshot_ts for o in self.outcomes if o.loaded
        } - _find_empty_extracts(self._tallies)
        latest = max(loaded, default=datetime.min)
        cause = f"older than the loaded extract of {latest}"
        return {
            e: cause
            for e in set(extracts) - _find_empty_extracts(self._landed)
            if e < latest
        }

    def extended(self, outcomes: Sequence[LoadOutcome]) -> dict[str, Any]:
        """Return the log with `outcomes` added, as progress metadata to commit."""
        page_stats = self._tallies
        for outcome in outcomes:
            if outcome.snapshot_ts in self._landed:
                page_stats[outcome.snapshot_ts] = self._landed[outcome.snapshot_ts]
            if not outcome.loaded:
                logger.warning("Extract %s refused for %s: %s", *outcome[:3])
        latest = {(o.snapshot_ts, o.table_name): o for o in [*self.outcomes, *outcomes]}
        # An empty extract inherits the row count of its predecessor, which may have arrived later.
        empty_extracts = _find_empty_extracts(page_stats)
        row_counts = {}
        entries = []
        for outcome in sorted(latest.values(), key=attrgetter("snapshot_ts")):
            if (
                outcome.snapshot_ts not in empty_extracts
                or outcome.table_name not in row_counts
            ):
                row_counts[outcome.table_name] = outcome.rows_after
            entries.append(outcome._replace(rows_after=row_counts[outcome.table_name]))
        return _serialize_progress(entries, page_stats)

    def truncated(self, cutoff: datetime) -> dict[str, Any]:
        """Return the log without the extracts after `cutoff`, as progress metadata to commit."""
        page_stats = {
            extract: stats
            for extract, stats in self._tallies.items()
            if extract <= cutoff
        }
        return _serialize_progress(
            [o for o in self.outcomes if o.snapshot_ts <= cutoff], page_stats
        )


def _collect_page_stats(
    pages: DataFrame, entities: Sequence[Entity]
) -> dict[datetime, PageStats]:
    last_landed = "max(nvl(string(landed_at), ''))"
    metrics = ["count(DISTINCT entity, page_no)", "max(page_no)", last_landed]
    aggregates = [
        expr(f"{metric} FILTER (WHERE {entity_predicate(entities)})")
        for metric in metrics
    ]
    rows = pages.groupBy("snapshot_ts").agg(*aggregates).collect()
    return {extract: stats if stats[0] else [] for extract, *stats in rows}


def _find_empty_extracts(page_stats: Mapping[datetime, PageStats]) -> set[datetime]:
    return {extract for extract, stats in page_stats.items() if not stats}


def _serialize_progress(
    outcomes: Iterable[LoadOutcome], page_stats: Mapping[datetime, PageStats]
) -> dict[str, Any]:
    return {
        "outcomes": [[ts.isoformat(), *rest] for ts, *rest in outcomes],
        "tallies": {
            extract.isoformat(): stats for extract, stats in page_stats.items()
        },
    }


class RowCounts:
    """Table row counts after each extract, when several extracts are merged in one step.

    `deltas` holds the number of rows `added` to each `table_name`, and the `snapshot_ts` of the
    extract that added them, or null for pre-existing rows.
    """

    def __init__(self, deltas: DataFrame):
        self._added = deltas.groupBy("table_name", "snapshot_ts").sum("added").collect()

    @classmethod
    def of_keys(
        cls, stored_tables: Mapping[Table, DataFrame], incoming_keys: DataFrame
    ) -> RowCounts:
        """Build row counts from the stored tables and every key (`row_id`) in the extracts.

        The incoming keys are materialized first. If they turn out to be small enough, they are
        broadcast, and the stored keys are scanned without a shuffle.
        """
        first_seen = incoming_keys.groupBy("table_name", "row_id").agg(
            expr("min(snapshot_ts) snapshot_ts")
        )
        key_dfs = [
            df.selectExpr(f"'{t.name}'", t.key) for t, df in stored_tables.items()
        ]
        stored_keys = reduce(DataFrame.union, key_dfs).toDF("table_name", "row_id")
        with temporary_table(first_seen) as first_seen:
            matched_keys = stored_keys.join(first_seen, ["table_name", "row_id"])
            return cls(
                first_seen.selectExpr("table_name", "snapshot_ts", "1 AS added")
                .union(matched_keys.selectExpr("table_name", "snapshot_ts", "-1"))
                .union(stored_keys.selectExpr("table_name", "NULL", "1"))
            )

    def outcome(
        self, extract: datetime, table: Table, cause: str | None
    ) -> LoadOutcome:
        rows_after = sum(
            count
            for name, added_at, count in self._added
            if name == table.name and (added_at is None or added_at <= extract)
        )
        return LoadOutcome(extract, table.name, cause, rows_after)


def filter_by_extracts(df: DataFrame, extracts: Iterable[datetime]) -> DataFrame:
    return df.filter(in_timestamps("snapshot_ts", extracts))


def batch_extracts(
    extracts: Sequence[datetime], batch_size: int | None
) -> list[Sequence[datetime]]:
    """Split extracts into consecutive batches of `batch_size`, or a single batch if it is unset."""
    batch_size = batch_size or len(extracts) or 1
    return [
        extracts[start : start + batch_size]
        for start in range(0, len(extracts), batch_size)
    ]


def count_faults(rejects: DataFrame) -> defaultdict[datetime, FaultCounts]:
    """Count rejected pages and records by extract. Duplicate pages are counted once."""
    counts = rejects.groupBy("snapshot_ts", "entity", "reason").agg(
        expr("count(DISTINCT page_no, pos)")
    )
    faults = defaultdict(dict)
    for extract, entity, reason, count in counts.collect():
        faults[extract][entity, reason] = count
    return faults


def format_faults(faults: Mapping[tuple[str, str], int]) -> str | None:
    """Format faults as a refusal reason, such as 'deals: 2 bad_status'. Return None if empty."""
    parts = [
        f"{entity}: {count} {fault}"
        for (entity, fault), count in sorted(faults.items())
    ]
    return "; ".join(parts) or None


def outcomes_to_df(spark: SparkSession, outcomes: Iterable[LoadOutcome]) -> DataFrame:
    return create_small_df(spark, ((*o, o.loaded) for o in outcomes), RUN_LOG.schema)
