"""Machine learning jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.prices import estimate_prices
from starloom.learning.recommendations import (
    HOLDOUT_CONDITION,
    get_purchases,
    recommend_products,
)
from starloom.learning.segments import compute_company_activity, segment_companies
from starloom.model import COMPANIES, DEALS, LINE_ITEMS, PRODUCTS
from starloom.sources.datasets import read_table, read_tables


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five segments by purchase volume and product variety."""
    tables = read_tables(
        spark, data_dir, COMPANIES.table, DEALS.table, LINE_ITEMS.table
    )
    return segment_companies(compute_company_activity(*tables))


def product_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices from product text to help impute missing prices and detect outliers."""
    return estimate_prices(read_table(spark, data_dir, PRODUCTS.table))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per company, holding out some purchases for evaluation."""
    purchases = get_purchases(
        *read_tables(spark, data_dir, LINE_ITEMS.table, DEALS.table)
    )
    return recommend_products(purchases.filter(f"NOT {HOLDOUT_CONDITION}"))
