"""Revenue reports. A line item's amount is its quantity times the unit price, rounded to cents.

Line items can be skewed on any product, deal, contact or company, so they are either
pre-aggregated by the join key or joined with `skew_join`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starloom.functions.money import MONEY, amount, money_total, to_money
from starloom.functions.time import truncate_to_month
from starloom.model import LINE_ITEM_ORDER
from starloom.operators.intervals import join_as_of
from starloom.operators.numbering import with_running_sum
from starloom.operators.skew import skew_join
from starloom.operators.upsert import last_write_wins
from starloom.runtime import checkpoint

# A product gets the first class whose threshold exceeds the cumulative revenue share of the
# products ranked above it.
REVENUE_CLASSES = {"A": Decimal("0.80"), "B": Decimal("0.95")}
LONG_TAIL_CLASS = "C"


def unit_prices(products: DataFrame) -> DataFrame:
    return products.selectExpr("product_id", f"{to_money('price')} AS unit_price")


def with_amount(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Add an `amount` column, which is null if the quantity or price is missing."""
    return skew_join(line_items, unit_prices(products), "product_id").selectExpr(
        *line_items.columns, f"{amount('quantity', 'unit_price')} AS amount"
    )


def with_company(line_items: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the deal's `company_id`, dropping line items that have no company."""
    return skew_join(
        line_items, deals.select("deal_id", "company_id").dropna(), "deal_id", "inner"
    )


def denormalize_line_items(
    contacts: DataFrame,
    companies: DataFrame,
    deals: DataFrame,
    products: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Join the facts to all four dimensions, keeping rows with unmatched foreign keys."""
    # Join contacts and companies to deals first, since there are fewer deals than line items.
    company_dim = companies.withColumnRenamed("name", "company_name")
    wide_deals = skew_join(
        skew_join(deals, contacts, "contact_id"),
        company_dim,
        "company_id",
        keys_from=deals,
    )
    product_dim = products.selectExpr(
        "product_id",
        "name AS product_name",
        "price",
        f"{to_money('price')} AS unit_price",
    )
    joined = skew_join(
        skew_join(facts, product_dim, "product_id"),
        wide_deals,
        "deal_id",
        keys_from=facts,
    )
    return joined.selectExpr(
        "* EXCEPT (unit_price)", f"{amount('quantity', 'unit_price')} amount"
    )


def totals_by_deal(
    facts: DataFrame, deals: DataFrame, products: DataFrame
) -> DataFrame:
    """Return line item counts and totals per deal, with zeros for deals without line items."""
    totals = (
        with_amount(facts, products)
        .groupBy("deal_id")
        .agg(
            expr("count(*) AS line_items"),
            expr("count_if(amount IS NULL) AS unpriced_items"),
            expr("count(DISTINCT product_id) AS products"),
            expr("sum(quantity) AS units"),
            expr("sum(amount) AS deal_value"),
        )
    )
    return (
        deals.select("deal_id", "company_id")
        .join(totals, "deal_id", "left")
        .selectExpr(
            "deal_id",
            "company_id",
            *(f"nvl({column}, 0) AS {column}" for column in totals.columns[1:]),
        )
    )


def revenue_by_account(
    facts: DataFrame, deals: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue by company and contact, with subtotals for each and a grand total.

    Line items are pre-aggregated by deal. Each deal belongs to one group per grain, so the deal
    count needs no DISTINCT, and the cube's fourfold expansion applies to deals, not line items.
    """
    grain_expr = (
        "elt(int(grouping_id()) + 1, 'company_contact', 'company', 'contact', 'total')"
    )
    return (
        with_amount(facts, products)
        .groupBy("deal_id")
        .agg(
            expr("count(*) lines"),
            expr("sum(quantity) units"),
            expr("sum(amount) amount"),
        )
        .join(deals, "deal_id", "left")
        .cube("company_id", "contact_id")
        .agg(
            expr(f"{grain_expr} AS grain"),
            expr("sum(lines) AS line_items"),
            expr("count(deal_id) AS deals"),
            expr("nvl(sum(units), 0) AS units"),
            expr(f"{money_total('amount')} AS revenue"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def classify_products_by_revenue(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Rank all products by revenue, adding the cumulative revenue and ABC class."""
    units = facts.groupBy("product_id").agg(expr("sum(quantity) AS units"))
    revenues = checkpoint(
        unit_prices(products)
        .join(units, "product_id", "left")
        .selectExpr("product_id", f"nvl({amount('units', 'unit_price')}, 0) AS revenue")
    )
    total_revenue = revenues.selectExpr(money_total("revenue")).first()[0]
    when_clauses = " ".join(
        f"WHEN 100 * (running_sum - revenue) < {100 * share:f} * {total_revenue:f} THEN '{name}'"
        for name, share in REVENUE_CLASSES.items()
    )
    return with_running_sum(
        revenues, [desc("revenue"), "product_id"], "revenue"
    ).selectExpr(
        "product_id",
        "revenue",
        "row_no AS revenue_rank",
        f"CAST(running_sum AS {MONEY}) AS running_revenue",
        f"CASE WHEN revenue <= 0 THEN '{LONG_TAIL_CLASS}' {when_clauses}"
        f" ELSE '{LONG_TAIL_CLASS}' END AS revenue_class",
    )


def top_products(
    facts: DataFrame, deals: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` products by revenue for each company.

    Spark applies the rank limit within each task before the shuffle, so even a company that buys
    every product sends only a few rows per task to its window partition.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY company_id ORDER BY revenue DESC, product_id)"
    )
    units = (
        with_company(facts.filter("quantity IS NOT NULL"), deals)
        .groupBy("company_id", "product_id")
        .agg(expr("sum(quantity) AS units"))
    )
    prices = unit_prices(products.filter("price IS NOT NULL"))
    return (
        skew_join(units, prices, "product_id", "inner", keys_from=facts)
        .selectExpr("*", f"{amount('units', 'unit_price')} AS revenue")
        .selectExpr(
            "company_id", f"{rank_expr} AS place", "product_id", "units", "revenue"
        )
        .filter(f"place <= {top_n}")
    )


def get_latest_items(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record of each line item."""
    projected = records.select("line_item_id", *LINE_ITEM_ORDER, *columns)
    return last_write_wins(projected, ["line_item_id"], LINE_ITEM_ORDER).drop(
        *LINE_ITEM_ORDER
    )


def join_product_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Join each line item to the product version that was valid when the item was created."""
    items = get_latest_items(records, "product_id", "created_at")
    return join_as_of(
        items, history, "product_id", "created_at", ["surrogate_key", "price"]
    )


def restated_revenue(
    records: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare monthly revenue for the same line items at historical and current prices."""
    items = get_latest_items(records, "product_id", "created_at", "quantity")
    dated_items = items.filter("created_at IS NOT NULL")
    return (
        join_as_of(dated_items, history, "product_id", "created_at", ["price"])
        .groupBy(
            expr(f"{truncate_to_month('created_at')} AS month_start"),
            "product_id",
            "price",
        )
        .agg(
            expr("count(*) AS line_items"),
            expr("count(quantity) AS counted_items"),
            expr("sum(quantity) AS units"),
        )
        .join(unit_prices(products), "product_id", "left")
        .selectExpr(
            "*", "IF(price IS NULL OR unit_price IS NULL, NULL, units) AS priced_units"
        )
        .groupBy("month_start")
        .agg(
            expr("sum(line_items) AS line_items"),
            expr("sum(IF(priced_units IS NULL, 0, counted_items)) AS priced_items"),
            expr(
                f"{money_total(amount('priced_units', to_money('price')))} historic_revenue"
            ),
            expr(
                f"{money_total(amount('priced_units', 'unit_price'))} current_revenue"
            ),
        )
        .selectExpr(
            "*", f"CAST(current_revenue - historic_revenue AS {MONEY}) AS difference"
        )
    )


def repricing_impact(previous_values: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the revenue impact of each price change in the latest load, using recorded units."""
    repriced = previous_values.selectExpr(
        "product_id",
        f"{to_money('previous_price')} old_price",
        f"{to_money('price')} new_price",
    ).filter("old_price <> new_price")
    sales = (
        skew_join(facts, repriced, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(expr("sum(quantity) AS units"), expr("count(DISTINCT deal_id) AS deals"))
    )
    return (
        repriced.join(sales, "product_id", "left")
        .fillna(0, ["units", "deals"])
        .selectExpr(
            "*", f"{amount('units', '(new_price - old_price)')} AS revenue_change"
        )
    )
