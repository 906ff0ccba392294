"""Company segmentation by purchase volume and product variety."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.learning.clusters import assign_clusters
from starloom.reports.revenue import with_company

ACTIVITY_COLUMNS = ["deals", "line_items", "products"]


def compute_company_activity(
    companies: DataFrame, deals: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the deals, line items and distinct products for every company."""
    deal_counts = deals.groupBy("company_id").agg(expr("count(*) AS deals"))
    purchase_counts = (
        with_company(facts, deals)
        .groupBy("company_id")
        .agg(
            expr("count(*) AS line_items"),
            expr("count(DISTINCT product_id) AS products"),
        )
    )
    return (
        companies.select("company_id")
        .join(deal_counts, "company_id", "left")
        .join(purchase_counts, "company_id", "left")
        .fillna(0, ACTIVITY_COLUMNS)
    )


def segment_companies(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means `segment` column. Counts are log-transformed so outliers do not dominate."""
    features_expr = (
        "array(" + ", ".join(f"log1p({column})" for column in ACTIVITY_COLUMNS) + ")"
    )
    return assign_clusters(activity, features_expr, num_segments).withColumnRenamed(
        "cluster", "segment"
    )
