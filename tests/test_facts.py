import pytest

from starloom.model import DEALS, LINE_ITEM_RECORDS, PRODUCTS
from starloom.plans import facts
from tests.builders import day, make_df
from tests.compare import assert_rows

STORED_FACTS = [(1, 10, 20, 1), (2, 10, None, None)]


def records(spark, *rows):
    """Build a DataFrame of line item records from (item, day, seq, deal, product, quantity)."""
    full_rows = [(item_id, day(n), *rest, None, day(n)) for item_id, n, *rest in rows]
    return make_df(spark, LINE_ITEM_RECORDS, full_rows)


@pytest.fixture
def warehouse(spark, store):
    rows = {
        facts.FACTS: STORED_FACTS,
        DEALS.table: [(10, 1, 1)],
        PRODUCTS.table: [(20, "a", "b", 1.0)],
    }
    store.commit(
        store.write_all({table: make_df(spark, table, rows[table]) for table in rows})
    )
    return store


def test_orphan_does_not_supersede_earlier_valid_record(spark, warehouse):
    orphan = (1, 2, 0, 99, 20, 7)
    records_df = records(
        spark, (1, 1, 5, None, 20, 3), (1, 1, 4, 10, 20, 2), orphan, orphan
    )
    for _ in range(2):
        facts.backfill_facts(records_df, warehouse)
        assert_rows(warehouse.read(facts.FACTS), [(1, None, 20, 3), STORED_FACTS[1]])
        assert_rows(warehouse.read(facts.ORPHAN_RECORDS).select("deal_id"), [(99,)])


def test_adds_placeholders_for_all_missing_parents(spark, warehouse):
    records_df = records(
        spark, (1, 2, 0, 99, 99, 1), (2, 1, 0, 99, None, 1), (2, 3, 0, 99, 20, 1)
    )
    added_df = facts.add_missing_parents(records_df, warehouse)
    assert_rows(
        added_df, [("dim_deals", 99, day(1), 2), ("dim_products", 99, day(2), 1)]
    )
    assert_rows(facts.add_missing_parents(records_df, warehouse), [])
    assert_rows(warehouse.read(DEALS.table), [(10, 1, 1), (99, None, None)])


def test_facts_can_be_queried_as_of_any_load(spark, warehouse):
    first_batch = [
        (1, 1, 0, 10, 20, 9),
        (1, 1, 1, 10, 20, 5),
        (2, 1, 2, 10, None, None),
    ]
    second_batch = [(1, 3, 0, 10, 20, None), (3, 3, 1, None, None, None)]
    facts.record_fact_loads(records(spark, *first_batch), warehouse)
    facts.record_fact_loads(records(spark, *first_batch, *second_batch), warehouse)

    assert_rows(facts.facts_as_of(warehouse, day(0)), STORED_FACTS)
    assert_rows(facts.facts_as_of(warehouse, day(2)), [(1, 10, 20, 5), STORED_FACTS[1]])
    assert_rows(
        facts.facts_as_of(warehouse),
        [(1, 10, 20, None), STORED_FACTS[1], (3, None, None, None)],
    )
    summary_df = facts.summarize_fact_loads(warehouse)
    assert_rows(summary_df, [(day(1), 0, 1, 1, 2, 5), (day(3), 1, 1, 0, 3, 0)])

    late_batch = [(3, 2, 0, None, None, None)]
    facts.record_fact_loads(records(spark, *late_batch), warehouse)
    late_batch.append((4, 2, 1, None, None, 7))
    facts.record_fact_loads(
        records(spark, *first_batch, *second_batch, *late_batch), warehouse
    )
    assert_rows(
        facts.summarize_fact_loads(warehouse),
        [(day(1), 0, 1, 1, 2, 5), (day(2), 2, 0, 0, 4, 12), (day(3), 0, 1, 1, 4, 7)],
    )


@pytest.mark.parametrize("hot_item", [1, None])
@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_loads_handle_hot_keys_null_keys_and_duplicate_rows(
    spark, store, configure, hot_item, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    stored_rows = [(hot_item, 10, 20, 1), STORED_FACTS[1], STORED_FACTS[1]]
    store.save(facts.FACTS, make_df(spark, facts.FACTS, stored_rows))
    facts.record_fact_loads(records(spark), store)
    assert_rows(facts.summarize_fact_loads(store), [])

    hot_key_rows = [
        (hot_item, n, seq, 10, 20, seq) for n in (1, 2) for seq in (None, *range(30))
    ]
    other_rows = [(2, 1, 30, 10, None, None), (3, 2, None, None, None, None)] * 2
    facts.record_fact_loads(records(spark, *hot_key_rows, *other_rows), store)
    assert_rows(
        store.read(facts.FACT_LOADS),
        [
            (hot_item, 10, 20, 29, "update", 28, day(1)),
            (2, 10, None, None, "unchanged", 0, day(1)),
            (hot_item, 10, 20, 29, "unchanged", 0, day(2)),
            (3, None, None, None, "insert", 0, day(2)),
        ],
    )
    summary_df = facts.summarize_fact_loads(store)
    assert_rows(summary_df, [(day(1), 0, 1, 1, 3, 29), (day(2), 1, 0, 1, 4, 29)])


def test_late_extract_preserves_actions_of_earlier_loads(spark, warehouse):
    on_time_rows = [
        (1, 1, 0, 10, 20, 9),
        (2, 1, 1, 10, None, None),
        (3, 1, 2, 10, 20, 1),
    ]
    on_time_rows.append((3, 3, 0, 10, 20, 2))
    facts.record_fact_loads(records(spark, *on_time_rows), warehouse)
    facts.record_fact_loads(records(spark, (3, 2, 0, 10, 20, 2)), warehouse)
    assert_rows(
        facts.summarize_fact_loads(warehouse),
        [(day(1), 1, 1, 1, 3, 10), (day(2), 0, 1, 0, 3, 11), (day(3), 0, 0, 1, 3, 11)],
    )
