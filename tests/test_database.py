"""JDBC publishing tests against an embedded, in-memory Derby database."""

from contextlib import nullcontext
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from starloom.model import COMPANIES, CONTACTS, DEALS, PRODUCTS
from starloom.sources import database
from tests.builders import make_df
from tests.compare import collect_rows

TABLE = PRODUCTS.table
INITIAL_ROWS = [
    (1, " spaced  ", "", 19.99),
    (2, None, "😀" * 255, None),
    (-(2**40), "O'Neil\n", "é", 0.0),
]


@pytest.fixture
def published(spark):
    target = database.create_in_memory_database(spark)
    database.publish(make_df(spark, TABLE, INITIAL_ROWS), TABLE, target)
    return target


def assert_published_rows(spark, target, expected_rows):
    actual_df = database.read_published(spark, TABLE, target)
    assert collect_rows(actual_df) == collect_rows(make_df(spark, TABLE, expected_rows))


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, published):
    batch = [(1, None, None, None), (3, "new", None, 200000.02)]
    # The second upload duplicates every row to simulate a task retry.
    for rows in (batch, batch + batch):
        database.publish(make_df(spark, TABLE, rows), TABLE, published)
        assert_published_rows(spark, published, INITIAL_ROWS[1:] + batch)


def test_failed_upsert_leaves_table_unchanged(spark, published):
    conflicting = [(3, "new", None, None), (1, "a", None, None), (1, "b", None, None)]
    with pytest.raises(Py4JJavaError):
        database.publish(make_df(spark, TABLE, conflicting), TABLE, published)
    assert_published_rows(spark, published, INITIAL_ROWS)


def test_database_rejects_foreign_key_violation(spark, published):
    rows_by_entity = {
        CONTACTS: [(1, "", "", "")],
        COMPANIES: [(2, "")],
        DEALS: [(3, 1, 2), (4, None, 2)],
    }
    for entity, rows in rows_by_entity.items():
        database.publish(make_df(spark, entity.table, rows), entity.table, published)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.publish(
            make_df(spark, DEALS.table, [(5, 1, 1)]), DEALS.table, published
        )


def test_catalog_permission_error_is_not_treated_as_missing_table(spark, monkeypatch):
    statement = Mock()
    statement.getConnection().getMetaData().getTables.side_effect = PermissionError
    monkeypatch.setattr(database, "_statement", lambda *_: nullcontext(statement))
    with pytest.raises(PermissionError):
        database.publish(
            make_df(spark, TABLE, INITIAL_ROWS),
            TABLE,
            database.create_in_memory_database(spark),
        )
    statement.execute.assert_not_called()


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "yarn"])
def test_cluster_master_requires_configured_database_url(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        database.create_in_memory_database(spark)


@pytest.mark.parametrize("master", ["local", "local[2]", "local[*]", "local[4,2]"])
def test_local_master_supports_in_memory_database(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert database.create_in_memory_database(spark).is_derby


def test_settings_are_read_from_conf_and_environment_and_hidden_from_repr(
    spark, configure, monkeypatch
):
    assert database.get_configured_database(spark) is None
    # The URL and password are fake test values.
    configure({database.URL_SETTING: "jdbc:postgresql://db.example/crm"})
    monkeypatch.setenv("STARLOOM_JDBC_PASSWORD", "made-up-password")
    monkeypatch.delenv("STARLOOM_JDBC_USER", raising=False)
    target = database.get_configured_database(spark)
    assert target.properties == {"password": "made-up-password"}
    assert "made-up-password" not in repr(target) and "db.example" not in repr(target)
