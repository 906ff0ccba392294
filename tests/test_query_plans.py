"""Check physical plan properties that only matter at data volumes too large to test directly."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from starloom.matching.names import expand_to_company_pairs
from starloom.model import (
    DEALS,
    ENTITIES,
    PAGES,
    PRODUCT_HISTORY,
    PRODUCT_STAGING,
    PRODUCTS,
)
from starloom.operators import scd2, skew
from starloom.operators.records import IS_VALID_RECORD, parse_typed_records
from starloom.plans.facts import record_fact_loads
from starloom.plans.load_log import RowCounts
from starloom.reports import baskets, revenue
from starloom.sources.datasets import read_table, read_tables
from starloom.sources.landing import land_pages, read_landed_pages
from tests.builders import day, page, pages

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|SinglePartition|Python"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scd2_merge_avoids_unscalable_operators_and_pushes_down_filter(
    spark, small_data, configure, plan_of
):
    configure(NO_BROADCAST)
    tables = read_tables(spark, small_data, PRODUCT_HISTORY, PRODUCT_STAGING)
    plan = plan_of(scd2.merge(*tables, PRODUCTS.table, day(1)))
    assert (
        not re.search(UNSCALABLE_PLAN_PATTERN, plan)
        and "PushedFilters: [IsNull(end_date)]" in plan
    )


def test_record_parsing_avoids_shuffle_and_stays_under_jit_method_size_limit(
    spark, small_data, plan_of
):
    records_df = parse_typed_records(read_table(spark, small_data, PAGES), ENTITIES)
    for df in (records_df, records_df.filter(IS_VALID_RECORD)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        # The body is parsed once, plus a fallback parse that only runs for malformed pages.
        assert plan.count("from_json(StructField(pages") == 2
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


def test_load_prunes_landing_partitions_by_entity(spark, tmp_path, plan_of):
    land_pages(pages(spark, page("deals", 1), page("products", 1)), str(tmp_path))
    plan = plan_of(
        parse_typed_records(read_landed_pages(spark, str(tmp_path)), [DEALS])
    )
    assert (
        re.search(r"PartitionFilters: .*entity#\d+ = deals", plan)
        and "landed_at" not in plan
    )


@pytest.mark.parametrize("hot_product", ["0", "NULL"])
def test_hot_product_line_items_are_spread_across_partitions(
    spark, configure, hot_product
):
    configure(NO_BROADCAST)
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    facts_df = spark.range(60_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_product}, id % 1000) AS product_id", "1 AS quantity"
    )
    products_df = spark.range(1000).selectExpr("id AS product_id", "1.5F AS price")
    priced_df = revenue.with_amount(facts_df, products_df).selectExpr(
        "amount", "spark_partition_id()"
    )

    amounts, partition_ids = zip(*priced_df.collect(), strict=True)
    assert (
        len(amounts) == 60_000
        and amounts.count(None) == (hot_product == "NULL") * 20_000
    )
    assert max(Counter(partition_ids).values()) < 2 * 60_000 / 16


@pytest.fixture
def largest_task_share(configure):
    configure(NO_BROADCAST)
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )

    def measure(df) -> float:
        partition_sizes = Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        )
        return max(partition_sizes.values()) / partition_sizes.total()

    return measure


def test_hot_deal_detection_does_not_recompute_joins(
    spark, configure, plan_of, monkeypatch
):
    configure(NO_BROADCAST)
    captured_plans = []
    original_hot_values = skew.hot_values

    def spy_on_hot_values(df, key_expr):
        captured_plans.append(plan_of(df))
        return original_hot_values(df, key_expr)

    monkeypatch.setattr(skew, "hot_values", spy_on_hot_values)
    baskets.find_product_pairs(
        spark.range(90).selectExpr("id DIV 3 deal_id", "id % 9 product_id")
    )
    assert captured_plans and not any("Join" in plan for plan in captured_plans)


def test_companies_with_common_name_are_spread_across_partitions(
    spark, largest_task_share
):
    companies_df = spark.range(9000).selectExpr(
        "id AS company_id", "least(id, 2) AS id", "IF(id < 2, 1, 8998) AS namesakes"
    )
    similar_names_df = spark.sql(
        "VALUES (0L, 2L, 0.8), (2L, 1L, 0.9) AS pairs(id_a, id_b, similarity)"
    )
    assert (
        largest_task_share(expand_to_company_pairs(similar_names_df, companies_df))
        < 2 / 16
    )


def test_price_join_is_salted_for_product_bought_by_every_company(
    spark, configure, plan_of
):
    configure(NO_BROADCAST)
    facts_df = spark.range(900).selectExpr(
        "id DIV 3 deal_id", "id % 3 * id product_id", "1 quantity"
    )
    deals_df = spark.range(300).selectExpr("id AS deal_id", "id AS company_id")
    products_df = spark.range(1800).selectExpr("id AS product_id", "float(id) AS price")
    plan = plan_of(revenue.top_products(facts_df, deals_df, products_df))
    assert re.search(r"hashpartitioning\(product_id#\w+, salt#", plan)


@pytest.fixture
def fact_load_shuffles(spark, store, configure, plan_of, monkeypatch):
    """Return a function listing each shuffle's keys in a 900-record load, given an item ID expression."""
    configure(NO_BROADCAST)

    def get_shuffle_keys(item_id_expr: str) -> list[list[str]]:
        monkeypatch.setattr(store, "write", Mock(wraps=store.write))
        records_df = spark.range(900).selectExpr(
            f"{item_id_expr} AS line_item_id",
            "make_timestamp_ntz(2024, 3, int(1 + id % 2), 0, 0, 0) AS snapshot_ts",
            *(f"id AS {column}" for column in ("seq", "deal_id", "product_id")),
            "1 AS quantity",
        )
        record_fact_loads(records_df, store)
        plan = plan_of(store.write.call_args.args[1], "simple")
        return [
            re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange (.*)", plan)
        ]

    return get_shuffle_keys


def test_fact_load_shuffles_records_once(fact_load_shuffles):
    assert fact_load_shuffles("id DIV 2") == [["line_item_id"]]


def test_hot_item_is_pre_aggregated_before_shuffle_by_item(fact_load_shuffles):
    shuffle_keys = fact_load_shuffles("IF(id % 3 = 0, 0, id)")
    assert shuffle_keys == [["line_item_id"], ["line_item_id", "snapshot_ts"]]


def test_row_counts_do_not_shuffle_stored_keys_for_small_extract(spark, plan_of):
    class RowCountsSpy(RowCounts):
        def __init__(self, df):
            self.plan = plan_of(df)

    stored_keys_df = spark.range(10**10).toDF(DEALS.key)
    incoming_keys_df = spark.range(5).selectExpr(
        "'dim_deals' table_name", "id row_id", "now() snapshot_ts"
    )
    assert (
        "hashpartitioning"
        not in RowCountsSpy.of_keys(
            {DEALS.table: stored_keys_df}, incoming_keys_df
        ).plan
    )
