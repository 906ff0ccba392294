"""Stage each product extract as a typed table with one row per product."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.time import timestamp_array
from starloom.model import PRODUCT_STAGING, PRODUCTS
from starloom.operators.records import (
    IS_VALID_RECORD,
    filter_by_entities,
    extract_rejects,
    parse_typed_records,
)
from starloom.operators.upsert import last_write_wins
from starloom.plans.load_log import (
    FaultCounts,
    LoadLog,
    LoadOutcome,
    format_faults,
    filter_by_extracts,
)
from starloom.sources.datasets import repartition_small_scan
from starloom.sources.store import TableStore

# Partition value for rejected pages and records. Extract partitions are numbered from 1.
REJECTS = 0


class StagedExtracts:
    """Product pages from a set of extracts, parsed once and written to one partition per extract.

    Each partition holds the latest valid record per product. `sizes` holds that record count for
    every extract with product pages, and `refusals` holds the rejection reason for every extract
    with validation errors or duplicate ids.
    """

    def __init__(
        self, pages: DataFrame, extracts: Sequence[datetime], store: TableStore
    ):
        self._extracts = list(extracts)
        self._store = store.ensure(PRODUCT_STAGING)
        self._folder = store.new_folder(PRODUCT_STAGING)
        staging_df = _build_staging_rows(pages, extracts)
        staging_df.write.partitionBy("extract").parquet(self._folder)
        self._rows = store.spark.read.schema(staging_df.schema).parquet(self._folder)

        self.sizes: dict[datetime, int] = {}
        faults: dict[datetime, FaultCounts] = defaultdict(dict)
        counts = self._rows.groupBy("snapshot_ts", "extract", "fault").count().collect()
        for extract, partition, fault, count in counts:
            self.sizes[extract] = self.sizes.get(extract, 0) + (
                0 if partition == REJECTS else count
            )
            if fault:
                faults[extract][PRODUCTS.name, fault] = count
        self.refusals = {
            extract: format_faults(fault_counts)
            for extract, fault_counts in faults.items()
        }

    def replace_staging(self, extract: datetime) -> None:
        """Overwrite the staging table with one extract, even if the extract has no products."""
        partition_path = f"{self._folder}/extract={self._number(extract)}"
        self._store.commit(
            {PRODUCT_STAGING: [partition_path] if self.sizes[extract] else []}
        )

    def listings(self, extracts: Sequence[datetime]) -> DataFrame:
        """Return the staged products for the given extracts, with their `snapshot_ts`."""
        partition_filter = self._rows["extract"].isin(
            [self._number(extract) for extract in extracts]
        )
        return self._rows.filter(partition_filter).selectExpr(
            *PRODUCT_STAGING.columns, "snapshot_ts"
        )

    def rejects(self, extracts: Sequence[datetime]) -> DataFrame:
        """Return the invalid pages and records for the given extracts."""
        return extract_rejects(
            filter_by_extracts(self._rows.filter(f"extract = {REJECTS}"), extracts)
        )

    def _number(self, extract: datetime) -> int:
        return self._extracts.index(extract) + 1


def _build_staging_rows(pages: DataFrame, extracts: Sequence[datetime]) -> DataFrame:
    """Return one row per extract and product, plus one per reject.

    The same shuffle also deduplicates pages.
    """
    position = "struct(page_no, pos)"
    records = parse_typed_records(
        repartition_small_scan(filter_by_extracts(pages, extracts)), [PRODUCTS]
    ).selectExpr(
        "* EXCEPT (row_id)",
        f"row_id AS {PRODUCTS.key}",
        f"IF({IS_VALID_RECORD}, NULL, {position}) AS reject",
    )
    dedup_key = ["snapshot_ts", PRODUCTS.key, "reject"]
    extract_number = f"int(array_position({timestamp_array(extracts)}, snapshot_ts))"
    return last_write_wins(
        records, dedup_key, ["page_no", "pos"], f"min({position}) AS first"
    ).selectExpr(
        "* EXCEPT (fault, reject, first)",
        f"IF(first = {position}, fault, 'repeated_key') AS fault",
        f"IF(reject IS NULL, {extract_number}, {REJECTS}) AS extract",
    )


def reload_staging_table(pages: DataFrame, store: TableStore) -> list[LoadOutcome]:
    """Overwrite the staging table with each product extract in order.

    An extract with an invalid page, an invalid record or a duplicate id is rejected and leaves the
    table unchanged.
    """
    pages = filter_by_entities(pages, [PRODUCTS])
    log = LoadLog(store)
    extracts = log.pending_pages(pages, [PRODUCTS])
    staged = StagedExtracts(pages, extracts, store)
    rejection_reasons = staged.refusals | log.overtaken(extracts)
    outcomes = []
    row_count = store.read(PRODUCT_STAGING).count()
    for extract in extracts:
        if extract not in rejection_reasons:
            staged.replace_staging(extract)
            row_count = staged.sizes[extract]
        outcomes.append(
            LoadOutcome(
                extract, PRODUCT_STAGING.name, rejection_reasons.get(extract), row_count
            )
        )
    store.commit({}, **log.extended(outcomes))
    return outcomes
