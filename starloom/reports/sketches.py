"""Approximate aggregates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.money import MONEY
from starloom.model import Table
from starloom.operators.skew import find_heavy_hitters
from starloom.reports.revenue import with_amount
from starloom.runtime import checkpoint

KEY_SKETCHES = Table(
    "key_sketches",
    {
        "snapshot_ts": "timestamp_ntz",
        "key": "string",
        "row_count": "bigint",
        "sketch": "binary",
    },
)
SKETCHED_KEYS = {
    "line_item_id": "line_items",
    "deal_id": "deals",
    "product_id": "products",
}

# 2^14 registers take 8 kB and have a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.35% with 99% confidence.
QUANTILE_SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Doubles are accurate to the cent for amounts below this limit.
MAX_EXACT_DOUBLE = 10**13


def build_key_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per extract and key column, to be stored as KEY_SKETCHES."""
    sketch_aggs = [
        expr(f"hll_sketch_agg({key}, {HLL_BITS}) AS {key}") for key in SKETCHED_KEYS
    ]
    return (
        records.groupBy("snapshot_ts")
        .agg(expr("count(*) AS row_count"), *sketch_aggs)
        .unpivot(["snapshot_ts", "row_count"], list(SKETCHED_KEYS), "key", "sketch")
    )


def estimate_key_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per extract and cumulative distinct line items from the sketches."""
    running_union = "hll_union_agg(sketch) OVER (PARTITION BY key ORDER BY snapshot_ts)"
    agg_exprs = [
        f"max(own) FILTER (WHERE key = '{k}') {name}"
        for k, name in SKETCHED_KEYS.items()
    ]
    agg_exprs.append(
        "max(so_far) FILTER (WHERE key = 'line_item_id') line_items_so_far"
    )
    return (
        sketches.selectExpr(
            "*",
            "hll_sketch_estimate(sketch) AS own",
            f"hll_sketch_estimate({running_union}) AS so_far",
        )
        .groupBy("snapshot_ts", "row_count")
        .agg(*map(expr, agg_exprs))
    )


def estimate_deal_value_quantiles(
    facts: DataFrame, deals: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate deal value quantiles per company and overall. Each is an actual deal's exact value.

    The sketches store doubles to avoid overflow. The few values that exceed double precision are
    recovered by joining back to the original decimals.
    """
    deal_values = checkpoint(
        with_amount(facts, products)
        .filter("amount IS NOT NULL")
        .groupBy("deal_id")
        .agg(expr("sum(amount) AS value"))
        .join(deals, "deal_id")
        .selectExpr("company_id", "value", "double(value) AS rounded")
    )
    values_by_grain = (
        deal_values.selectExpr(
            "value", "rounded", "stack(2, 'company', company_id, 'total', 0L)"
        )
        .toDF("value", "rounded", "grain", "company_id")
        .filter("company_id IS NOT NULL")
    )
    keys = ["grain", "company_id"]
    sketch_expr = f"kll_sketch_agg_double(rounded, {QUANTILE_SKETCH_SIZE}) AS sketch"
    quantile_exprs = [
        f"'{n}', kll_sketch_get_quantile_double(sketch, {q}D)"
        for n, q in QUANTILES.items()
    ]
    large_values = values_by_grain.filter(
        f"abs(rounded) >= {MAX_EXACT_DOUBLE}"
    ).groupBy(*keys, "rounded")
    return (
        values_by_grain.groupBy(*keys)
        .agg(expr("count(*) AS deals"), expr(sketch_expr))
        .selectExpr(
            *keys,
            "deals",
            f"stack({len(quantile_exprs)}, {', '.join(quantile_exprs)}) AS (name, rounded)",
        )
        .join(large_values.agg(expr("min(value) AS value")), [*keys, "rounded"], "left")
        .groupBy(
            "grain",
            expr("IF(grain = 'total', NULL, company_id) AS company_id"),
            "deals",
        )
        .pivot("name", list(QUANTILES))
        .agg(expr(f"max(nvl(CAST(value AS {MONEY}), CAST(rounded AS {MONEY})))"))
    )


def find_hot_products(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products that account for at least `min_share` of each extract's rows.

    False positives are possible, but never for products below half of `min_share`.
    """
    return find_heavy_hitters(
        records, "product_id", min_share, by=["snapshot_ts"]
    ).selectExpr(
        "snapshot_ts",
        "item AS product_id",
        "total AS row_count",
        "count AS estimated_rows",
    )
