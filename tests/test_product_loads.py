from datetime import datetime

import pytest

from starloom.model import (
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCT_SNAPSHOTS,
    PRODUCT_STAGING,
)
from starloom.plans.load_log import LoadLog
from starloom.plans.products import (
    load_previous_from_snapshots,
    load_product_history,
    load_product_previous,
    roll_back_product_history,
)
from starloom.plans.quarantine import QUARANTINE
from starloom.plans.staging import reload_staging_table
from tests.builders import (
    SimulatedCrash,
    CrashingStore,
    day,
    make_df,
    page,
    pages,
    product,
    raw_page,
    reopen_store,
)
from tests.compare import assert_rows


def priced_product_page(day_number: int, price) -> tuple:
    return page("products", day_number, product(1, price=price))


def read_prices(store):
    return reopen_store(store).read(PRODUCT_PREVIOUS).select("previous_price", "price")


def test_staging_is_overwritten_unless_extract_is_rejected(spark, store):
    valid_page = page("products", 2, product(2))
    duplicate_key_page = page("products", 3, product("007"), product(7))
    outcomes = reload_staging_table(
        pages(
            spark, priced_product_page(1, 1), valid_page, valid_page, duplicate_key_page
        ),
        store,
    )
    assert [outcome.cause for outcome in outcomes] == [
        None,
        None,
        "products: 1 repeated_key",
    ]
    assert_rows(store.read(PRODUCT_STAGING), [(2, "bolt", "steel", 1.5)])

    reload_staging_table(pages(spark, page("products", 4)), store)
    assert_rows(store.read(PRODUCT_STAGING), [])


def test_loads_single_extract_at_explicit_run_time(spark, store):
    run_time = datetime(2024, 3, 31, 2, 30, 0, 123456)
    with pytest.raises(ValueError, match="one extract"):
        load_product_history(
            pages(spark, priced_product_page(1, 1), priced_product_page(2, 2)),
            store,
            run_time=run_time,
        )
    outcomes = load_product_history(
        pages(spark, priced_product_page(1, 1)), store, run_time=run_time
    )
    assert outcomes == [(day(1), "dim2_products", None, 1)]
    assert_rows(
        store.read(PRODUCT_HISTORY), [(1, 1, "bolt", "steel", 1, run_time, None)]
    )


def test_rolled_back_extracts_can_be_reloaded(spark, store):
    load_product_history(
        pages(spark, priced_product_page(1, 1), priced_product_page(2, 200)), store
    )
    roll_back_product_history(store, day(1))
    load_product_history(
        pages(spark, priced_product_page(1, 1), priced_product_page(2, 2)), store
    )
    history_df = store.read(PRODUCT_HISTORY).select("price", "start_date", "end_date")
    assert_rows(history_df, [(1, day(1), day(2)), (2, day(2), None)])


def test_quarantine_mode_loads_last_valid_record(spark, store):
    products_page = page(
        "products",
        1,
        product(1, price=1),
        product("01", price=2),
        product(1, price="x"),
    )
    failed_page = raw_page("products", 1, None, page_no=1, status=502)
    load_product_previous(
        pages(spark, products_page, failed_page, products_page), store, quarantine=True
    )
    assert_rows(read_prices(store), [(None, 2)])
    quarantined_df = store.read(QUARANTINE).select("page_no", "pos", "reason")
    assert_rows(quarantined_df, [(0, 2, "bad_value"), (1, -1, "bad_status")])


def test_rejected_extract_is_retried_only_on_request(spark, store):
    load_product_previous(
        pages(spark, priced_product_page(1, 1), priced_product_page(2, "x")), store
    )
    corrected_df = pages(spark, priced_product_page(1, 1), priced_product_page(2, 2))
    assert load_product_previous(corrected_df, store) == []
    load_product_previous(corrected_df, store, retry_refused=True)
    assert_rows(read_prices(store), [(1, 2)])
    assert [outcome.loaded for outcome in LoadLog(store).outcomes] == [True, True]


def test_extract_without_product_pages_leaves_products_unchanged(spark, store):
    pages_df = pages(
        spark, priced_product_page(1, 1), raw_page("deals", 2, None, status=500)
    )
    assert [o[2:] for o in load_product_previous(pages_df, store)] == [
        (None, 1),
        (None, 1),
    ]
    assert_rows(read_prices(store), [(None, 1)])
    assert store.read(PRODUCT_STAGING).count() == 1


def test_restart_preserves_table_and_shifts_previous_values_once(spark, store):
    snapshots_df = make_df(
        spark, PRODUCT_SNAPSHOTS, [(1, day(n), "", "", n, day(n)) for n in (1, 2, 3)]
    )
    crashing_store = CrashingStore(store.ensure(PRODUCT_PREVIOUS), commits=2)
    with pytest.raises(SimulatedCrash):
        load_previous_from_snapshots(
            snapshots_df, crashing_store, extracts_per_commit=1
        )
    assert_rows(read_prices(store), [(1, 2)])
    for _ in range(2):
        load_previous_from_snapshots(snapshots_df, reopen_store(store))
        assert_rows(read_prices(store), [(2, 3)])
