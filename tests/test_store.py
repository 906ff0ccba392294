from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starloom.model import COMPANIES, CONTACTS
from starloom.runtime import shared_root, temporary_table
from starloom.sources.store import TableStore
from tests.builders import SimulatedCrash, CrashingStore, make_df, reopen_store
from tests.compare import assert_rows

TABLE = COMPANIES.table


def test_ensure_creates_empty_table_and_preserves_existing_data(spark, store):
    assert_rows(store.ensure(TABLE).read(TABLE), [])
    store.save(TABLE, make_df(spark, TABLE, [(1, "a")]))
    assert_rows(
        reopen_store(store).ensure(TABLE, seed_dir="/nowhere").read(TABLE), [(1, "a")]
    )


def test_reading_unknown_table_raises(store):
    with pytest.raises(LookupError, match=TABLE.name):
        store.read(TABLE)


def test_table_supports_self_overwrite_and_time_travel(spark, store):
    store.save(TABLE, make_df(spark, TABLE, [(1, "a")]))
    store.save(TABLE, store.read(TABLE).selectExpr("company_id", "upper(name) AS name"))
    assert_rows(reopen_store(store).read(TABLE), [(1, "A")])
    assert_rows(TableStore(spark, store.root, version=1).read(TABLE), [(1, "a")])


def test_failed_write_leaves_table_readable(spark, store):
    store.save(TABLE, make_df(spark, TABLE, [(1, "a")]))
    failing_df = spark.range(9).selectExpr(
        "id company_id", "string(assert_true(id < 8)) name"
    )
    with pytest.raises(PySparkException):
        store.save(TABLE, failing_df)
    assert_rows(reopen_store(store).read(TABLE), [(1, "a")])


def test_finds_latest_commit_regardless_of_commit_count(store):
    for number in range(1, 12):
        store.commit({}, number=number)
        assert reopen_store(store).progress == {"number": number}


def test_stale_writer_cannot_commit(store):
    reopen_store(store).commit({}, writer="first")
    with pytest.raises(FileExistsError):
        store.commit({}, writer="second")
    assert reopen_store(store).progress == {"writer": "first"}


def test_incomplete_ordered_commit_is_rolled_back(store):
    store.ensure(CONTACTS.table, TABLE)
    with pytest.raises(SimulatedCrash):
        CrashingStore(store, 1).commit_in_order(
            {CONTACTS.table: ["a"], TABLE: ["b"]}, done=True
        )
    reopened = reopen_store(store)
    assert (
        reopened.folders(CONTACTS.table),
        reopened.folders(TABLE),
        reopened.progress,
    ) == (["a"], [], {})
    reopened.undo_unfinished()
    assert reopen_store(store).folders(CONTACTS.table) == []


def test_obsolete_folders_are_old_versions_and_uncommitted_writes(spark, store):
    df = make_df(spark, TABLE, [(1, "a")])
    uncommitted = store.write(TABLE, df)
    superseded = store.write(TABLE, df)
    store.commit({TABLE: superseded})
    store.save(TABLE, df)
    store.commit({TABLE: store.append(TABLE, df)})
    assert sorted(store.obsolete_folders(keep_commits=1)) == sorted(
        uncommitted + superseded
    )
    assert store.obsolete_folders(keep_commits=3) == []


def test_temporary_table_is_removed_on_context_exit(spark):
    with temporary_table(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
