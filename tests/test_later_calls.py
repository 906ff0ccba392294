"""Test incremental job runs against the same store after new data has landed."""

import os
import time

import pytest

from starloom import model
from starloom.history import jobs as history
from starloom.plans.load_log import LoadLog
from starloom.plans.products import load_product_history, load_product_previous
from starloom.plans.warehouse import load_warehouse
from starloom.reports.jobs import approx_extract_cardinality
from tests.builders import day, make_df, page, pages, product
from tests.compare import assert_rows


@pytest.fixture
def land(spark, tmp_path):
    def write_table(table, rows, mode="append"):
        make_df(spark, table, rows).write.parquet(
            f"{tmp_path}/{table.name}.parquet", mode=mode
        )

    return write_table


@pytest.fixture
def call(spark, tmp_path):
    return lambda job, **options: job(
        spark, str(tmp_path), f"{tmp_path}/output", **options
    )


def priced_products_page(day_number, *product_ids):
    return page(
        "products", day_number, *(product(id, price=day_number) for id in product_ids)
    )


def item(item_id, day_number, quantity=1):
    return (
        item_id,
        day(day_number),
        item_id,
        None,
        None,
        quantity,
        None,
        day(day_number),
    )


@pytest.mark.parametrize(
    "load, table, prices, sizes",
    [
        (load_warehouse, model.PRODUCTS.table, [3], [1, 2, 2, 2]),
        (load_product_history, model.PRODUCT_HISTORY, [1, 2, 3], [1, 3, 4, 4]),
        (load_product_previous, model.PRODUCT_PREVIOUS, [3], [1, 2, 2, 2]),
    ],
)
def test_pages_of_other_entities_do_not_cause_skipped_extracts(
    spark, store, load, table, prices, sizes
):
    initial_pages = [priced_products_page(1, 1), page("tickets", 3), page("tickets", 4)]
    load(pages(spark, *initial_pages), store)
    load(
        pages(
            spark,
            *initial_pages,
            priced_products_page(2, 1, 2),
            priced_products_page(3, 1),
        ),
        store,
    )
    assert_rows(
        store.read(table).filter("product_id = 1").select("price"), list(zip(prices))
    )
    logged_outcomes = [
        o[2:] for o in LoadLog(store).outcomes if o.table_name == table.name
    ]
    assert logged_outcomes == [(None, row_count) for row_count in sizes]


def test_sketches_include_late_arriving_rows(land, call):
    land(model.LINE_ITEM_RECORDS, [item(0, 1), item(0, 2)])
    call(approx_extract_cardinality)
    land(model.LINE_ITEM_RECORDS, [item(id, 1) for id in range(1, 10)])
    expected = [(day(1), 10, 10, 0, 0, 10), (day(2), 1, 1, 0, 0, 10)]
    assert_rows(call(approx_extract_cardinality), expected)


def test_scd3_merges_are_incremental_and_apply_each_staged_batch_once(land, call):
    land(model.PRODUCT_PREVIOUS, [])
    for staged_rows in ([(1, "", "", 1.0), (2, "", "", 5.0)], [(2, "", "", 6.0)]):
        land(model.PRODUCT_STAGING, staged_rows, "overwrite")
        call(history.scd3_merge)
    price_columns = ["product_id", "previous_price", "price"]
    assert_rows(
        call(history.scd3_merge).select(price_columns), [(1, None, 1), (2, 5, 6)]
    )

    land(model.PRODUCT_SNAPSHOTS, [(1, day(1), "", "", 2.0, day(1))])
    for _ in range(2):
        assert_rows(
            call(history.scd3_merge_on_change).select(price_columns),
            [(1, 1, 2), (2, 5, 6)],
        )
