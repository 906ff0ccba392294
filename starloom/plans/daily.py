"""Daily pipeline that runs all three loads on every landed extract and writes one run log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model import LOAD_FOLDERS, PAGES
from starloom.plans.load_log import RUN_LOG, LoadLog, LoadOutcome, outcomes_to_df
from starloom.plans.products import load_product_history, load_product_previous
from starloom.plans.warehouse import load_warehouse
from starloom.runtime import run_concurrently
from starloom.sources.datasets import read_table
from starloom.sources.store import TableStore

LOADS = {
    "warehouse": load_warehouse,
    "product_history": load_product_history,
    "product_previous": load_product_previous,
}


def run_daily_loads(
    spark: SparkSession,
    input_dir: str,
    root: str,
    *,
    seed_dir: str | None = None,
    retry_refused: bool = False,
) -> DataFrame:
    """Update the seven tables under `root` from the pages of the dataset in `input_dir`.

    The loads run concurrently and each skips extracts it has already processed, so this can be
    scheduled at any interval and rerun after a failure. Missing tables are seeded from
    `seed_dir`, or created empty. Afterwards `root` can be read as a dataset.

    Returns the persisted run log, covering all runs so far.
    """
    pages = read_table(spark, input_dir, PAGES)

    def run_load(name: str) -> list[LoadOutcome]:
        store = TableStore(spark, f"{root}/{name}").ensure(
            *LOAD_FOLDERS[name], seed_dir=seed_dir
        )
        LOADS[name](pages, store, retry_refused=retry_refused)
        return LoadLog(store).outcomes

    logs = run_concurrently(spark, {name: partial(run_load, name) for name in LOADS})
    entries = outcomes_to_df(
        spark, (outcome for log in logs.values() for outcome in log)
    )
    return TableStore(spark, f"{root}/log").save(RUN_LOG, entries.coalesce(1))
