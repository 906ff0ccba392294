"""Analytical queries over the SCD2 product history.

Each window partition holds one product's versions. A load adds at most one version per product, so
partition size is bounded by the number of loads, regardless of product popularity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starloom.functions.time import seconds_between, timestamp_array
from starloom.model import PRODUCTS
from starloom.operators.scd2 import build_versions

VERSION_WINDOW = "OVER (PARTITION BY product_id ORDER BY start_date, surrogate_key)"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def audit_intervals(history: DataFrame) -> DataFrame:
    """Count open versions, gaps and overlaps per product.

    A product is flagged as `frozen` if it has a version whose attributes are all null.
    """
    all_null = " AND ".join(f"{column} IS NULL" for column in PRODUCTS.table.attributes)
    return (
        history.selectExpr("*", f"{all_null} AS is_blank")
        .selectExpr("*", f"lead(start_date) {VERSION_WINDOW} AS next_start")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS version_count"),
            expr("count_if(end_date IS NULL) AS open_count"),
            expr("count_if(end_date < next_start) AS gap_count"),
            expr(
                "count_if(nvl(end_date > next_start, next_start IS NOT NULL)) AS overlap_count"
            ),
            expr("any(is_blank) AS frozen"),
        )
    )


def build_hybrid_dimension(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return each version with the product's previous and current values (SCD type 6)."""
    current = products.selectExpr(
        "product_id", "name AS current_name", "price AS current_price"
    )
    return history.join(current, "product_id", "left").selectExpr(
        "surrogate_key",
        "product_id",
        f"row_number() {VERSION_WINDOW} AS version_no",
        "start_date",
        "end_date",
        "end_date IS NULL AS is_open",
        "name",
        f"lag(name) {VERSION_WINDOW} AS previous_name",
        "current_name",
        "price",
        f"lag(price) {VERSION_WINDOW} AS previous_price",
        "current_price",
    )


def constant_price_periods(history: DataFrame) -> DataFrame:
    """Merge contiguous versions with the same price into periods (gaps and islands)."""
    same_period = f"lag(end_date) {VERSION_WINDOW} <=> start_date AND lag(price) {VERSION_WINDOW} <=> price"
    return (
        history.selectExpr("*", f"IF({same_period}, 0, 1) AS starts_period")
        .selectExpr("*", f"sum(starts_period) {VERSION_WINDOW} AS period")
        .groupBy("product_id", "period")
        .agg(
            expr("min(start_date) AS start_date"),
            expr("max_by(end_date, start_date) AS end_date"),
            expr("min(price) AS price"),
            expr("count(*) AS version_count"),
        )
        .drop("period")
    )


def time_weighted_prices(history: DataFrame, months: Sequence[datetime]) -> DataFrame:
    """Compute the average price per product and month, weighted by each version's valid time."""
    month_end = "month + INTERVAL 1 MONTH"
    overlap = seconds_between(
        "greatest(start_date, month)", f"least(end_date, {month_end})"
    )
    return (
        history.filter("price IS NOT NULL")
        .repartition("product_id")
        .selectExpr("*", f"explode({timestamp_array(months)}) AS month")
        .selectExpr(
            "product_id", "date(month) AS month_start", "price", f"{overlap} AS seconds"
        )
        .filter("seconds > 0")
        .groupBy("product_id", "month_start")
        .agg(
            expr("double(sum(seconds)) AS covered_seconds"),
            expr("sum(double(price) * seconds) / sum(seconds) AS average_price"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
        )
    )


def late_corrections(
    corrected: DataFrame,
    snapshots: DataFrame,
    max_delay: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> DataFrame:
    """Diff the history built from all `snapshots` against one built without late-arriving rows."""
    on_time = snapshots.filter(col("landed_at") <= col("snapshot_ts") + lit(max_delay))
    old = build_versions(on_time, PRODUCTS.table).selectExpr(
        "product_id", "start_date", "end_date AS old_end", "true AS in_old"
    )
    new = corrected.selectExpr(
        "product_id", "start_date", "end_date AS new_end", "true AS in_new"
    )
    correction_expr = """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
                         WHEN NOT old_end <=> new_end THEN 'redated' END AS correction"""
    return (
        old.join(new, ["product_id", "start_date"], "full")
        .selectExpr("product_id", "start_date", correction_expr, "old_end", "new_end")
        .filter("correction IS NOT NULL")
    )
