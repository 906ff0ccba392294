"""Market basket analysis. Each deal is treated as a basket of distinct products."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from starloom.operators.pairs import (
    frequent_items,
    frequent_itemsets,
    frequent_pairs,
    with_both_items,
)
from starloom.operators.skew import skew_join
from starloom.runtime import checkpoint


def _build_baskets(facts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products per deal and the number of deals with at least one product."""
    line_items = facts.filter("deal_id IS NOT NULL AND product_id IS NOT NULL")
    basket_items = checkpoint(
        line_items.selectExpr("deal_id AS basket", "product_id AS item").distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def find_product_pairs(facts: DataFrame, min_deals: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_deals` deals, with their lift."""
    basket_items, deal_count = _build_baskets(facts)
    frequent_products = frequent_items(basket_items, min_deals)
    candidates = skew_join(basket_items, frequent_products, "item", "left_semi")
    pairs = frequent_pairs(candidates, min_deals, keys_from=basket_items)
    return with_both_items(pairs, frequent_products, "deals").selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_deals",
        "deals_a",
        "deals_b",
        f"double(shared) * {deal_count} / (double(deals_a) * deals_b) AS lift",
    )


def find_product_bundles(
    facts: DataFrame,
    min_deals: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets that meet both the `min_deals` count and `min_support` fraction."""
    basket_items, deal_count = _build_baskets(facts)
    min_support_count = max(min_deals, ceil(deal_count * min_support))
    return frequent_itemsets(basket_items, min_support_count, max_size).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS bundle",
        "size(items) AS bundle_size",
        "baskets AS deals",
        f"baskets / {deal_count} AS support",
    )
