"""Cohort retention analysis for companies, grouped by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode, sequence

from starloom.functions.time import truncate_to_month
from starloom.reports.revenue import get_latest_items
from starloom.runtime import checkpoint


def compute_retention(records: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the share of active companies per cohort and month, up to the last active month.

    Line items are deduplicated by deal and month before the join, which limits skew from hot deal
    or company keys. All arrays and windows hold one entry per calendar month.
    """
    deal_months = (
        get_latest_items(records, "deal_id", "created_at")
        .selectExpr("deal_id", f"{truncate_to_month('created_at')} AS month")
        .dropna()
        .distinct()
    )
    active_counts = checkpoint(
        deal_months.join(deals.filter("company_id IS NOT NULL"), "deal_id")
        .groupBy("company_id")
        .agg(expr("min(month) AS cohort_month"), expr("collect_set(month) AS months"))
        .selectExpr("cohort_month", "explode(months) AS month")
        .groupBy("cohort_month", "month")
        .count()
    )
    last_month = lit(active_counts.selectExpr("string(max(month))").first()[0]).cast(
        "date"
    )
    month_sequence = sequence("cohort_month", last_month, expr("INTERVAL 1 MONTH"))
    return (
        active_counts.groupBy("cohort_month")
        .agg(expr("map_from_entries(collect_list(struct(month, count))) AS counts"))
        .select("*", posexplode(month_sequence).alias("months_since", "month"))
        .selectExpr(
            "cohort_month",
            "months_since",
            "counts[cohort_month] AS cohort_size",
            "nvl(counts[month], 0) AS active_companies",
        )
        .selectExpr("*", "active_companies / cohort_size AS retention")
    )
