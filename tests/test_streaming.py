"""Stream the sample dataset in chunks, restarting before each chunk and replaying a batch.

Regardless of how rows are split or which batches are replayed, the final table must match the
result of the job's SQL over the full dataset.
"""

import shutil
from pathlib import Path

import pytest
from starloom.model import LINE_ITEM_RECORDS, PRODUCT_SNAPSHOTS, Table
from starloom.sources.datasets import stream_table
from starloom.streaming import line_items
from tests.builders import day, make_df
from tests.compare import assert_rows

# SQL expressions assigning each row to a chunk (0-2). ANY_ORDER spreads duplicates across chunks.
ANY_ORDER = "hash(row_number() OVER ()) % 3"
BY_EXTRACT = "least((dense_rank() OVER (ORDER BY snapshot_ts) - 1) // 4, 2)"
OLDEST_FIRST = "ntile(3) OVER (ORDER BY snapshot_ts, hash(landed_at)) - 1"
BY_LANDING = "ntile(3) OVER (ORDER BY landed_at) - 1"


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the table commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_running_stream_processes_one_file_per_micro_batch(spark, store, tmp_path):
    source_dir = f"{tmp_path}/{LINE_ITEM_RECORDS.name}.parquet"
    for n in (2, 3, 1):
        record = (1, day(n), 0, None, None, n, None, day(n))
        make_df(spark, LINE_ITEM_RECORDS, [record]).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
    records = stream_table(spark, str(tmp_path), LINE_ITEM_RECORDS, files_per_batch=1)
    query = (
        line_items.stream_facts(records, store)
        .trigger(processingTime="0 seconds")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.progress["batch_id"] == 2
    assert_rows(line_items.live_facts(store).read().select("quantity"), [(3,)])
