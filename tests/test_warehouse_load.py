import json
import random

import pytest

from starloom.model import CONTACTS, DEALS, ENTITIES, WAREHOUSE_TABLES
from starloom.plans.quarantine import QUARANTINE, load_with_quarantine
from starloom.plans.warehouse import load_warehouse, union_warehouse_tables
from tests import sequential
from tests.builders import (
    SimulatedCrash,
    CrashingStore,
    company,
    contact,
    day,
    deal,
    line_item,
    page,
    pages,
    product,
    raw_page,
    record,
    reopen_store,
)
from tests.compare import assert_rows, collect_rows

BUILDERS = dict(
    zip(ENTITIES, [contact, company, deal, product, line_item], strict=True)
)


def make_extract(n: int, **overrides) -> list[tuple]:
    """Build an extract for day n, defaulting to one valid record with ID n per entity."""
    records = [contact(n), company(n), deal(n, n, n), product(n), line_item(n, n, n)]
    return [
        page(e.name, n, *overrides.get(e.name, [r])) for e, r in zip(ENTITIES, records)
    ]


def count_loaded_tables(outcomes, n: int) -> int:
    return sum(outcome.loaded for outcome in outcomes if outcome.snapshot_ts == day(n))


def test_each_error_type_stops_extract_load_at_expected_table(spark, store, caplog):
    pages_df = pages(
        spark,
        *make_extract(1),
        raw_page("tickets", 1, None, status=500),
        *make_extract(2),
        raw_page("deals", 2, None, page_no=1, status=500),
        *make_extract(3, line_items=[record(3, quantity=1)]),
        *make_extract(4, products=[product(4, price="1.5f"), product(4)]),
        *make_extract(5, deals=[deal(5, 2, 5)]),
        *make_extract(6, line_items=[line_item(6, 4, None)]),
    )
    outcomes = load_warehouse(pages_df, store)

    assert [count_loaded_tables(outcomes, n) for n in range(1, 7)] == [5, 0, 0, 3, 2, 5]
    assert [o.cause for o in outcomes if o.table_name == "fact_line_items"] == [
        None,
        "deals: 1 bad_status",
        "line_items: 1 missing_path",
        "products: 1 bad_value",
        "deals: 1 unknown contacts",
        None,
    ]
    assert [o.rows_after for o in outcomes if o.table_name == "dim_deals"] == [
        1,
        1,
        1,
        2,
        2,
        3,
    ]
    assert_rows(store.read(DEALS.table), [(1, 1, 1), (4, 4, 4), (6, 6, 6)])
    assert "deals: 1 bad_status" in caplog.text


def random_rows(rng: random.Random, n: int) -> dict[str, list[tuple]]:
    """Generate rows whose foreign keys mostly target extract n, sometimes earlier or later ones."""

    def random_fk():
        return rng.choices([n, None, n - 1, n - 2, n + 1], [40, 4, 4, 2, 1])[0]

    def random_text():
        return rng.choice(["", " a", "😀", None])

    ids = [n, rng.randint(1, n), n]
    return {
        "contacts": [(id, random_text(), random_text(), random_text()) for id in ids],
        "companies": [(id, random_text()) for id in ids],
        "deals": [(id, random_fk(), random_fk()) for id in ids],
        "products": [
            (id, random_text(), random_text(), rng.choice([0.5, None])) for id in ids
        ],
        "line_items": [
            (id, random_fk(), random_fk(), rng.randint(-1, 3)) for id in ids
        ],
    }


@pytest.mark.parametrize("policy", ["tables", "atomic", "quarantine"])
def test_backlog_load_matches_sequential_loads(spark, store, policy):
    rng = random.Random(5)
    extracts = {n: random_rows(rng, n) for n in range(1, 30)}
    raw_pages = [
        page(entity.name, n, *(build(*row) for row in rows[entity.name]))
        for n, rows in extracts.items()
        for entity, build in BUILDERS.items()
    ]
    raw_pages = pages(spark, *rng.sample(raw_pages, len(raw_pages)), *raw_pages[::4])
    if policy == "quarantine":
        load_with_quarantine(raw_pages, store)
    else:
        outcomes = load_warehouse(raw_pages, store, atomic=policy == "atomic")
        assert {outcome.loaded for outcome in outcomes} == {True, False}
    expected = sequential.warehouse(list(extracts.values()), policy)
    for entity in ENTITIES:
        assert_rows(store.read(entity.table), list(expected[entity.name].values()))


def test_rerun_after_crash_between_table_commits_is_idempotent(spark, store):
    # The first deal's contact arrives a day late and is already committed when the crash occurs.
    pages_df = pages(spark, *make_extract(1, deals=[deal(1, 2, 1)]), *make_extract(2))
    store.ensure(*WAREHOUSE_TABLES)
    with pytest.raises(SimulatedCrash):
        load_warehouse(pages_df, CrashingStore(store, commits=2))
    assert [reopen_store(store).read(table).count() for table in WAREHOUSE_TABLES] == [
        2,
        2,
        0,
        0,
        0,
    ]

    store = reopen_store(store)
    load_warehouse(pages_df, store)
    assert [store.read(table).count() for table in WAREHOUSE_TABLES] == [2, 2, 1, 1, 1]
    assert load_warehouse(pages_df, reopen_store(store)) == []


def test_atomic_load_commits_once_and_rejects_stale_extract(spark, store):
    initial_version = store.ensure(*WAREHOUSE_TABLES).version
    load_warehouse(pages(spark, *make_extract(2)), store, atomic=True)
    assert store.version == initial_version + 1

    outcomes = load_warehouse(pages(spark, *make_extract(1)), store, atomic=True)
    assert {outcome.cause for outcome in outcomes} == {
        f"older than the loaded extract of {day(2)}"
    }
    assert_rows(store.read(CONTACTS.table).select("contact_id"), [(2,)])


def test_quarantined_rows_keep_raw_content_and_are_not_retried(spark, store):
    orphan = deal(1, 2, 1) | {"archived": False}
    bad_page = raw_page("companies", 2, "<html>made-up error page</html>", page_no=1)
    pages_df = pages(
        spark, *make_extract(1, deals=[orphan]), *make_extract(2), bad_page, bad_page
    )
    load_with_quarantine(pages_df, store)
    initial_rows = collect_rows(union_warehouse_tables(store))
    load_with_quarantine(pages_df, store)

    assert collect_rows(union_warehouse_tables(store)) == initial_rows
    page_row, deal_row, item_row = sorted(store.read(QUARANTINE).collect())
    assert (page_row.pos, page_row.reason, page_row.content) == (
        -1,
        "bad_body",
        bad_page[4],
    )
    assert (deal_row.reason, json.loads(deal_row.content)) == ("orphan", orphan)
    assert (item_row.reason, json.loads(item_row.content)) == (
        "orphan",
        line_item(1, 1, 1),
    )
