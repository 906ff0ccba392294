"""Product recommendations using collaborative filtering.

Companies are clustered by their latent factors from ALS matrix factorisation, and a product's score
is the fraction of a cluster's companies that bought it. One ranking per cluster then yields the
exact top N for every member, without scoring each company against the whole catalog.
"""

from __future__ import annotations

from math import cbrt, ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starloom.learning.clusters import SEED, assign_clusters
from starloom.operators.numbering import with_row_number
from starloom.operators.skew import skew_join, with_group_aggregates
from starloom.reports.revenue import with_company
from starloom.runtime import checkpoint

# Hold out a fifth of the purchases for evaluating the recommendations.
HOLDOUT_CONDITION = "(pmod(company_id, 5) + pmod(product_id, 5)) % 5 = 0"
# k is this factor times the cube root of the company count, so cluster count and size both grow.
CLUSTER_FACTOR = 1.5
# Sentinel for the global popularity ranking, the fallback when a cluster has too few purchases.
GLOBAL_CLUSTER_ID = -1
RANKS_PER_ROW = 10_000


def get_purchases(facts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the distinct (company_id, product_id) pairs across all deals."""
    return (
        with_company(facts, deals)
        .select("company_id", "product_id")
        .dropna()
        .distinct()
    )


def recommend_products(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each company's `top_n` products among those that only other companies have bought."""
    purchases = checkpoint(purchases)
    companies = _build_id_index(purchases, "company_id", "owned", "company_no")
    products = _build_id_index(purchases, "product_id", "all_buyers", "product_no")
    num_companies = companies.count()
    if not num_companies:
        return purchases.selectExpr(
            "company_id", "1 AS place", "product_id", "0D AS score"
        )
    company_factors = _with_latent_factors(companies, products, purchases)
    members = assign_clusters(
        company_factors, "taste", ceil(CLUSTER_FACTOR * cbrt(num_companies))
    )
    members = members.select("company_id", "owned", "cluster")
    members = checkpoint(
        with_group_aggregates(members, ["cluster"], {"peers": "count(*)"})
    )

    # A company has already bought at most `owned` of the ranked products, so its top N are within
    # the first `owned + top_n` ranks. Generate those ranks in chunks, as `owned` can be huge.
    max_rank = f"owned + {top_n}"
    rank_chunk = f"sequence(start, least(start + {RANKS_PER_ROW - 1}, {max_rank}))"
    candidate_ranks = (
        members.selectExpr(
            "* EXCEPT (cluster)",
            f"explode(array(cluster, {GLOBAL_CLUSTER_ID})) AS cluster",
        )
        .selectExpr("*", f"explode(sequence(1, {max_rank}, {RANKS_PER_ROW})) AS start")
        .selectExpr("company_id", "peers", "cluster", f"explode({rank_chunk}) AS rank")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY company_id ORDER BY score DESC, product_id)"
    )
    return (
        skew_join(
            candidate_ranks,
            _rank_products_by_cluster(purchases, members, products, num_companies),
            ["cluster", "rank"],
            "inner",
        )
        .groupBy("company_id", "product_id")
        .agg(expr("max(votes / (peers + 1)) AS score"))
        .join(purchases, ["company_id", "product_id"], "left_anti")
        .selectExpr("company_id", f"{rank_expr} AS place", "product_id", "score")
        .filter(f"place <= {top_n}")
    )


def _build_id_index(
    purchases: DataFrame, key: str, count_col: str, index_col: str
) -> DataFrame:
    """Return each key with its purchase count and an index that fits ALS's 32-bit IDs."""
    counts = with_row_number(
        purchases.groupBy(key).agg(expr(f"count(*) AS {count_col}")), [key]
    )
    return counts.selectExpr(key, count_col, f"int(row_no) AS {index_col}")


def _with_latent_factors(
    companies: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Add each company's latent factors, L2-normalised to remove the effect of company size."""
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    ratings = skew_join(purchases, companies, "company_id")
    ratings = skew_join(ratings, products, "product_id", keys_from=purchases)
    ratings = checkpoint(
        ratings.selectExpr("company_no `user`", "product_no item", "1F AS rating")
    )
    als = ALS(rank=8, maxIter=5, regParam=0.1, implicitPrefs=True, alpha=5.0, seed=SEED)
    factors = als.setNumBlocks(num_blocks).fit(ratings).userFactors
    norm_expr = "sqrt(aggregate(features, 1e-12D, (sum, x) -> sum + x * x))"
    return (
        companies.join(factors.toDF("company_no", "features"), "company_no")
        .selectExpr("*", f"{norm_expr} AS length")
        .selectExpr(*companies.columns, "transform(features, x -> x / length) AS taste")
    )


def _rank_products_by_cluster(
    purchases: DataFrame, members: DataFrame, products: DataFrame, num_companies: int
) -> DataFrame:
    """Rank purchased products by `votes` in each cluster, and globally under GLOBAL_CLUSTER_ID.

    `votes` is the number of buyers in the cluster plus a smoothing term: the fraction of all
    companies that bought the product.
    """
    cluster_buyers = (
        skew_join(purchases, members, "company_id")
        .groupBy("cluster", "product_id")
        .agg(expr("count(*) AS buyers"))
    )
    scores = checkpoint(
        skew_join(cluster_buyers, products, "product_id", keys_from=purchases)
        .unionByName(
            products.selectExpr("*", f"{GLOBAL_CLUSTER_ID} AS cluster", "0L AS buyers")
        )
        .selectExpr(
            "cluster", "product_id", f"buyers + all_buyers / {num_companies} AS votes"
        )
    )
    ordered = with_row_number(scores, ["cluster", desc("votes"), "product_id"])
    ranked = with_group_aggregates(ordered, ["cluster"], {"first": "min(row_no)"})
    return ranked.selectExpr(
        "cluster", "product_id", "votes", "row_no - first + 1 AS rank"
    )
