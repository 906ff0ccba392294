"""Test reports with nulls, orphaned keys and edge-case amounts, and sketches against exact values."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil, floor

import pytest

from starloom.model import DEALS, LINE_ITEM_RECORDS, LINE_ITEMS, PRODUCTS
from starloom.quality.tables import profile_columns
from starloom.reports import baskets, jobs, revenue, sketches
from tests.builders import day, make_df
from tests.compare import assert_rows

MAX_QUANTITY = 2**31 - 1


@pytest.fixture
def sales(spark):
    facts = [
        (1, 1, 1, 3),
        (2, 1, 1, -1),
        (3, 2, 2, 5),
        (4, None, 1, 1),
        (5, 77, None, None),
    ]
    deals = [(1, 10, 100), (2, None, 100), (3, 10, None)]
    products = [(1, "a", "", 0.125), (2, "b", "", None), (3, "c", "", 590000.0625)]
    tables = {LINE_ITEMS.table: facts, DEALS.table: deals, PRODUCTS.table: products}
    return [make_df(spark, table, rows) for table, rows in tables.items()]


def test_deals_without_line_items_or_prices_have_zero_revenue(sales):
    assert_rows(
        revenue.totals_by_deal(*sales),
        [
            (1, 100, 2, 0, 1, 2, Decimal("0.26")),
            (2, 100, 1, 1, 1, 5, 0),
            (3, None, 0, 0, 0, 0, 0),
        ],
    )


def test_rollup_treats_null_key_as_separate_group(sales):
    rollup = revenue.revenue_by_account(*sales)
    assert_rows(
        rollup.filter("grain IN ('contact', 'total')").drop("company_id"),
        [
            ("contact", 10, 2, 1, 2, Decimal("0.26")),
            ("contact", None, 3, 2, 6, Decimal("0.13")),
            ("total", None, 5, 3, 8, Decimal("0.39")),
        ],
    )


def test_abc_class_thresholds_are_inclusive(spark):
    quantities = {1: 80, 2: 15, 3: 5, 4: 5, 5: -5}
    products = make_df(spark, PRODUCTS.table, [(id, "", "", 1.0) for id in range(1, 7)])
    facts = make_df(
        spark, LINE_ITEMS.table, [(id, None, id, n) for id, n in quantities.items()]
    )
    assert_rows(
        revenue.classify_products_by_revenue(products, facts).drop("revenue"),
        [(1, 1, 80, "A"), (2, 2, 95, "B"), (3, 3, 100, "C"), (4, 4, 105, "C")]
        + [(6, 5, 105, "C"), (5, 6, 100, "C")],
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_product_pairs_ignore_nulls_duplicates_and_rare_products_in_skewed_deal(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lines = [(deal, product) for deal in (1, 2, 3, None) for product in (7, 7, 8, None)]
    lines += [(3, rare_id) for rare_id in range(100, 160)] + [
        (4, 7),
        (5, 99),
        (6, None),
    ]
    facts = make_df(spark, LINE_ITEMS.table, [(1, *line, None) for line in lines])
    assert_rows(baskets.find_product_pairs(facts), [(7, 8, 3, 4, 3, 3 * 5 / (4 * 3))])
    assert_rows(baskets.find_product_pairs(facts.filter("deal_id IS NULL")), [])


def test_profiles_empty_table(spark):
    profile = profile_columns({DEALS.table: make_df(spark, DEALS.table)})
    assert_rows(
        profile, [("dim_deals", name, 0, 0, 0, 0, None) for name in DEALS.table.columns]
    )


def test_quantiles_are_actual_deal_values_within_rank_tolerance(spark, sales):
    rng = random.Random(3)
    companies = [None, 1, 2, 2, 2] + [3] * 30 + [4] * 20_000
    quantities = [rng.randint(-5, MAX_QUANTITY) for _ in companies]
    deals = make_df(
        spark, DEALS.table, [(id, None, c) for id, c in enumerate(companies)]
    )
    facts = make_df(
        spark, LINE_ITEMS.table, [(id, id, 3, n) for id, n in enumerate(quantities)]
    )
    deal_values = defaultdict(list)
    for company, quantity in zip(companies, quantities, strict=True):
        for group in {company, None}:
            deal_values[group].append(quantity * Decimal("590000.06"))

    rows = sketches.estimate_deal_value_quantiles(facts, deals, sales[2]).collect()
    assert Counter(row.company_id for row in rows) == Counter(deal_values.keys())
    for row in rows:
        exact_values = sorted(deal_values[row.company_id])
        assert row.deals == len(exact_values) and row.p50 <= row.p90 <= row.p99
        for name, q in sketches.QUANTILES.items():
            min_rank = max(floor((q - 0.01) * len(exact_values)), 1)
            assert (
                row[name]
                in exact_values[min_rank - 1 : ceil((q + 0.01) * len(exact_values))]
            )


def test_deal_value_exceeding_int64_cents_keeps_precision(spark):
    facts = make_df(spark, LINE_ITEMS.table, [(1, 1, 1, MAX_QUANTITY), (2, 1, 2, 1)])
    products = make_df(spark, PRODUCTS.table, [(1, "", "", 5e7), (2, "", "", 0.01)])
    deals = make_df(spark, DEALS.table, [(1, None, 0)])
    value = Decimal("107374182350000000.01")
    assert_rows(
        sketches.estimate_deal_value_quantiles(facts, deals, products),
        [
            ("company", 0, 1, value, value, value),
            ("total", None, 1, value, value, value),
        ],
    )


def random_records(days, rows_per_day):
    rng = random.Random(days[0])
    frequent_ids = [None] * 50 + [1] * 100 + [2] * 11 + [3] * 7 + [4] * 4

    def random_product_id():
        return (
            rng.choice(frequent_ids)
            if rng.random() < 0.172
            else rng.randrange(10, 10**6)
        )

    return [
        (
            rng.randrange(2 * rows_per_day),
            day(n),
            seq,
            None,
            random_product_id(),
            1,
            None,
            day(n),
        )
        for n in days
        for seq in range(rows_per_day)
    ]


def test_finds_hot_products_when_cardinality_exceeds_sketch_capacity(spark):
    rows = random_records([1], 40_000)
    counts = Counter(row[4] for row in rows if row[4])
    result = sketches.find_hot_products(
        make_df(spark, LINE_ITEM_RECORDS, rows).repartition(5)
    ).collect()
    hot_ids = {row.product_id for row in result}
    assert {
        id for id, count in counts.items() if count >= 0.01 * counts.total()
    } <= hot_ids
    for row in result:
        assert (
            row.row_count == counts.total()
            and counts[row.product_id] >= 0.005 * row.row_count
        )
        assert abs(row.estimated_rows - counts[row.product_id]) <= 0.005 * row.row_count


def test_cumulative_cardinality_needs_only_stored_sketches(spark, tmp_path):
    rows = []
    for days in ([1, 2], [3]):
        batch = random_records(days, 15_000)
        rows += batch
        path = f"{tmp_path}/from_day_{days[0]}"
        make_df(spark, LINE_ITEM_RECORDS, batch).write.parquet(
            f"{path}/line_item_records.parquet"
        )
        result = jobs.approx_extract_cardinality(
            spark, path, f"{tmp_path}/sketches"
        ).collect()

    assert len(result) == 3
    for actual in result:
        extract = [row for row in rows if row[1] == actual.snapshot_ts]
        seen_ids = {row[0] for row in rows if row[1] <= actual.snapshot_ts}
        expected = [len({row[i] for row in extract} - {None}) for i in (0, 3, 4)] + [
            len(seen_ids)
        ]
        assert actual.row_count == len(extract) and list(actual[2:]) == pytest.approx(
            expected, rel=0.05
        )
