"""Test the accuracy of the machine learning jobs on held-out data."""

import random
from collections import Counter, defaultdict
from math import isfinite, log
from statistics import geometric_mean, median

import numpy as np

from starloom.learning import jobs
from starloom.learning.prices import estimate_prices
from starloom.learning.recommendations import HOLDOUT_CONDITION, recommend_products
from starloom.learning.segments import segment_companies
from starloom.model import PRODUCTS
from starloom.runtime import create_small_df
from tests.builders import make_df
from tests.compare import assert_rows, connect_duckdb, collect_rows


def test_segments_are_compact_and_activity_counts_match_duckdb(spark, medium_data):
    rows = sorted(jobs.company_segments(spark, medium_data).collect())
    expected_counts = connect_duckdb(medium_data).sql("""
        SELECT company_id, count(DISTINCT deal_id), count(line_item_id), count(DISTINCT product_id)
        FROM dim_companies LEFT JOIN dim_deals USING (company_id)
        LEFT JOIN fact_line_items USING (deal_id) GROUP BY ALL ORDER BY ALL""")
    assert [row[:4] for row in rows] == expected_counts.fetchall()

    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_fewer_distinct_companies_than_segments(spark):
    schema = "company_id bigint, deals bigint, line_items bigint, products bigint"
    activity_df = create_small_df(
        spark, [(1, 0, 0, 0), (2, 0, 0, 0), (3, 9, 9, 9)], schema
    )
    segment_1, segment_2, segment_3 = (
        row.segment for row in sorted(segment_companies(activity_df).collect())
    )
    assert segment_1 == segment_2 != segment_3


def test_price_estimates_outperform_mean_price_baseline(spark, medium_data):
    rows = jobs.product_price_estimates(spark, medium_data).collect()
    baseline_price = geometric_mean(row.price for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    error = median(abs(log(row.estimated_price / row.price)) for row in test_rows)
    assert error <= 0.8 * median(
        abs(log(baseline_price / row.price)) for row in test_rows
    )
    assert all(
        row.estimated_price > 0 and isfinite(row.estimated_price) for row in rows
    )


def test_price_model_learns_from_thousands_of_rare_tokens(spark):
    products_df = spark.range(32_000).selectExpr(
        "id AS product_id",
        "concat('Model ', id DIV 4) AS name",
        "string(NULL) AS description",
        "float(exp(pmod(hash(id DIV 4), 1000) / 150)) AS price",
    )
    test_rows = estimate_prices(products_df).filter("role = 'test'").collect()
    baseline_price = geometric_mean(row.price for row in test_rows)
    error = median(abs(log(row.estimated_price / row.price)) for row in test_rows)
    assert error <= 0.3 * median(
        abs(log(baseline_price / row.price)) for row in test_rows
    )


def test_held_out_prices_do_not_leak_into_estimates(spark):
    train_rows = [(1, "bolt", None, 2.0), (2, "Pump", "", 800.0), (3, None, None, 40.0)]
    unpriced_rows = [(4, "pump", None, None), (6, "", "😀", 0.0), (7, "bolt", "", -1.0)]

    def collect_estimates(test_price):
        products_df = make_df(
            spark,
            PRODUCTS.table,
            [*train_rows, *unpriced_rows, (-5, "pump", "", test_price)],
        )
        return {
            row.product_id: row[2:] for row in estimate_prices(products_df).collect()
        }

    estimates = collect_estimates(1.0)
    assert estimates == collect_estimates(1e6)
    assert [estimates[id][0] for id in (1, -5, 4, 6, 7)] == ["train", "test"] + [
        "unpriced"
    ] * 3
    assert estimates[7][1] < estimates[6][1] < estimates[4][1] == estimates[-5][1]


def test_prices_are_estimated_without_training_data(spark):
    products_df = make_df(spark, PRODUCTS.table, [(1, "bolt", None, None)])
    assert_rows(estimate_prices(products_df), [(1, None, "unpriced", 1.0)])


def hits_against_best_sellers(purchases, recommendations_df) -> tuple[int, int]:
    """Validate recommendations and count holdout hits for the model and a best-seller baseline."""
    held_out = set()
    train_by_company = defaultdict(set)
    for company, product in purchases:
        if (company + product) % 5 == 0:
            held_out.add((company, product))
        else:
            train_by_company[company].add(product)
    sales = Counter(
        product for products in train_by_company.values() for product in products
    )
    best_sellers = sorted(sales, key=lambda product: (-sales[product], product))

    recommendations_by_company = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        recommendations_by_company[row.company_id].append(row)
    assert recommendations_by_company.keys() == train_by_company.keys()

    hits = baseline_hits = 0
    for company, rows in recommendations_by_company.items():
        _, ranks, products, scores = zip(*rows, strict=True)
        candidates = [
            product
            for product in best_sellers
            if product not in train_by_company[company]
        ]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & set(candidates)) == 10
        hits += sum((company, product) in held_out for product in products)
        baseline_hits += sum(
            (company, product) in held_out for product in candidates[:10]
        )
    return hits, baseline_hits


def test_recommendations_outperform_best_seller_baseline(spark, medium_data):
    purchases = connect_duckdb(medium_data).sql("""
        SELECT DISTINCT company_id, product_id FROM fact_line_items JOIN dim_deals USING (deal_id)
        WHERE company_id IS NOT NULL AND product_id IS NOT NULL""")
    recommendations_df = jobs.product_recommendations(spark, medium_data)
    hits, baseline_hits = hits_against_best_sellers(
        purchases.fetchall(), recommendations_df
    )
    assert hits > 1.2 * baseline_hits


def test_recommender_learns_preferences_of_few_companies_with_large_ids(spark):
    rng = random.Random(1)
    purchases = [
        (company << 40, (company % 3 << 40) + product)
        for company in range(29)
        for product in rng.sample(range(150), 100)
    ]
    purchases_df = create_small_df(
        spark, purchases, "company_id bigint, product_id bigint"
    )
    recommendations_df = recommend_products(
        purchases_df.filter(f"NOT {HOLDOUT_CONDITION}")
    )
    hits, baseline_hits = hits_against_best_sellers(purchases, recommendations_df)
    assert hits > 2 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    purchases = [(1, 10), (1, 11), (1, 12), (2, 11), (3, 12), (4, 12)]
    recommendations_df = recommend_products(
        create_small_df(spark, purchases, "company_id bigint, product_id bigint")
    )
    assert {
        row for row in collect_rows(recommendations_df.drop("score")) if row[0] < 3
    } == {(2, 1, 12), (2, 2, 10)}
