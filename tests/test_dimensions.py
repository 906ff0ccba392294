"""Test SCD Type 2 and Type 3 merges against fixed examples and a row-by-row reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.history import analysis
from starloom.model import (
    PRODUCT_HISTORY,
    PRODUCT_PREVIOUS,
    PRODUCT_SNAPSHOTS,
    PRODUCTS,
)
from starloom.operators import scd2, scd3, timelines
from tests import sequential
from tests.builders import day, make_df
from tests.compare import assert_rows

SOURCE = PRODUCTS.table

THREE_DAYS = {
    day(1): {1: ("bolt", "steel", 10), 2: ("nut", None, 5), 3: ("gear", "iron", 7)},
    day(2): {1: ("bolt", "steel", 12), 2: ("nut", "brass", 5), 4: ("ring", "gold", 9)},
    day(3): {1: ("bolt", "steel", 10), 2: ("nut", "brass", 6), 4: ("ring", None, 9)},
}


def make_staged_df(spark, products):
    return make_df(spark, SOURCE, [(id, *values) for id, values in products.items()])


def make_snapshots_df(spark, extracts):
    rows = [
        (id, t, *values, t)
        for t, products in extracts.items()
        for id, values in products.items()
    ]
    return make_df(spark, PRODUCT_SNAPSHOTS, rows[::-1] + rows[::7])


def random_extracts(days: range) -> sequential.Extracts:
    """Generate low-cardinality extracts with many nulls, so reverts and null matches are common."""
    rng = random.Random(days.start)
    choices = (["a", "a ", None], ["", "x", None], [1.0, 2.0, 3.0, None])
    return {
        day(n): {
            id: tuple(map(rng.choice, choices)) for id in rng.sample(range(300), 200)
        }
        for n in days
    }


def test_scd2_revert_leaves_no_open_version_and_null_counts_as_unchanged(spark):
    rows = []
    for snapshot_ts, products in THREE_DAYS.items():
        history_df = make_df(spark, PRODUCT_HISTORY, rows)
        rows = scd2.merge(
            history_df, make_staged_df(spark, products), SOURCE, snapshot_ts
        ).collect()
    assert sorted(rows) == [
        (1, 1, "bolt", "steel", 10, day(1), day(2)),
        (2, 2, "nut", None, 5, day(1), day(3)),
        (3, 3, "gear", "iron", 7, day(1), None),
        (4, 1, "bolt", "steel", 12, day(2), day(3)),
        (5, 4, "ring", "gold", 9, day(2), None),
        (6, 2, "nut", "brass", 6, day(3), None),
    ]


def test_scd3_merge_shifts_previous_values_on_every_load(spark):
    extracts = THREE_DAYS | {day(4): {1: ("bolt", "steel", 10)}}
    first_df, *later_dfs = (
        make_staged_df(spark, products) for products in extracts.values()
    )
    dimension_df = scd3.init_previous_columns(first_df, SOURCE)
    for staged_df in later_dfs:
        dimension_df = scd3.merge(dimension_df, staged_df, SOURCE)
    assert_rows(
        dimension_df,
        [
            (1, "bolt", "bolt", "steel", "steel", 10, 10),
            (2, "nut", "nut", "brass", "brass", 5, 6),
            (3, None, "gear", None, "iron", None, 7),
            (4, "ring", "ring", "gold", None, 9, 9),
        ],
    )


def test_prices_compare_in_single_precision(spark):
    history_df = make_df(
        spark, PRODUCT_HISTORY, [(1, 1, "a", "b", 200000.01, day(1), None)]
    )
    preview_df = scd2.preview_merge(
        history_df, make_staged_df(spark, {1: ("a", "b", 200000.02)}), SOURCE
    )
    assert_rows(preview_df, [(1, True, False, False, False)])


def test_preview_flags_rows_that_merge_would_lose(spark):
    history_rows = [
        (1, 1, "a", "b", 1, day(1), day(2)),
        (2, 1, "a", "b", 2, day(2), None),
        (3, 2, None, None, None, day(1), None),
    ]
    staged_df = make_staged_df(spark, dict.fromkeys([1, 2, 3], ("a", "b", 1)))
    assert_rows(
        scd2.preview_merge(
            make_df(spark, PRODUCT_HISTORY, history_rows), staged_df, SOURCE
        ),
        [
            (1, True, True, False, True),
            (2, True, False, False, True),
            (3, False, False, True, False),
        ],
    )


@pytest.mark.parametrize("stored_days", [range(0), range(1, 4)])
def test_scd2_replay_matches_daily_merges(spark, stored_days):
    stored_rows = sequential.version_history(random_extracts(stored_days))
    # Give some products multiple open versions, a state that a merge would never produce.
    stored_rows = [(*row[:-1], None) if row[0] % 9 == 0 else row for row in stored_rows]
    extracts = random_extracts(range(4, 12))
    history_df = make_df(spark, PRODUCT_HISTORY, stored_rows) if stored_rows else None
    replayed_df = scd2.replay(
        make_snapshots_df(spark, extracts).repartition(3), SOURCE, history_df
    )
    assert_rows(replayed_df, sequential.version_history(extracts, stored_rows))


@pytest.mark.parametrize("on_change", [False, True])
def test_scd3_replay_matches_daily_merges(spark, on_change):
    earlier = random_extracts(range(1, 3))
    later = random_extracts(range(3, 6))
    stored_df = make_df(
        spark, PRODUCT_PREVIOUS, sequential.previous_values(earlier, on_change)
    )
    assert_rows(
        scd3.replay(stored_df, make_snapshots_df(spark, later), SOURCE, on_change),
        sequential.previous_values(earlier | later, on_change),
    )


values = st.tuples(
    *[st.sampled_from(["", "a", None])] * 2, st.sampled_from([0.0, 1.0, None])
)
listings = st.dictionaries(st.integers(0, 12), values)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(listings, max_size=4), listings, st.booleans())
def test_scd2_merge_matches_reference_and_is_idempotent(
    spark, earlier, products, standard
):
    stored_rows = sequential.version_history(
        {day(n): e for n, e in enumerate(earlier)}, (), standard
    )
    expected = sequential.version_history({day(9): products}, stored_rows, standard)
    for history_rows, run_time in ((stored_rows, day(9)), (expected, day(10))):
        history_df = make_df(spark, PRODUCT_HISTORY, history_rows)
        assert_rows(
            scd2.merge(
                history_df, make_staged_df(spark, products), SOURCE, run_time, standard
            ),
            expected,
        )


def test_rollback_restores_history_as_of_timestamp(spark):
    extracts = random_extracts(range(1, 6))
    history_df = make_df(spark, PRODUCT_HISTORY, sequential.version_history(extracts))
    retained_extracts = {
        ts: products for ts, products in extracts.items() if ts <= day(3)
    }
    assert_rows(
        scd2.rollback(history_df, day(3)), sequential.version_history(retained_extracts)
    )


def test_applying_change_feed_reproduces_every_extract(spark):
    extracts = random_extracts(range(1, 12, 2))
    change_feed = timelines.diff_snapshots(
        make_snapshots_df(spark, extracts), SOURCE
    ).collect()
    catalog = {}
    for snapshot_ts, products in extracts.items():
        for change in (
            change for change in change_feed if change.snapshot_ts == snapshot_ts
        ):
            assert catalog.pop(change.product_id, None) == change.old != change.new
            if change.operation != "delete":
                catalog[change.product_id] = change.new
        assert catalog == products


def test_gaps_and_overlaps_split_price_periods_and_appear_in_audit(spark):
    intervals = [
        (1, 2, 5.0),
        (2, 3, 5.0),
        (4, None, 5.0),
        (6, 7, None),
        (7, None, None),
    ]
    rows = [
        (n, 1, None, None, p, day(a), b and day(b))
        for n, (a, b, p) in enumerate(intervals)
    ]
    history_df = make_df(spark, PRODUCT_HISTORY, rows)
    assert_rows(analysis.audit_intervals(history_df), [(1, 5, 2, 1, 1, True)])
    assert_rows(
        analysis.constant_price_periods(history_df),
        [
            (1, day(1), day(3), 5.0, 2),
            (1, day(4), None, 5.0, 1),
            (1, day(6), None, None, 2),
        ],
    )
