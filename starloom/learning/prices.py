"""Price prediction from product text, for imputing missing prices and detecting outliers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from starloom.runtime import cached

# Hold out one in five priced products as a test set for measuring model error.
SPLIT_ROLE_EXPR = """CASE WHEN NOT nvl(price > 0, false) THEN 'unpriced'
               WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END"""
# The ridge penalty, expressed as a pseudo-count of average-priced products containing each word.
PRIOR_PRODUCTS = 1.0
# Hash buckets per distinct word, chosen to keep collisions rare.
FEATURES_PER_WORD = 16
MIN_FEATURES = 1024


def estimate_prices(products: DataFrame) -> DataFrame:
    """Return each product's split `role` and an `estimated_price` from its name and description.

    The model is a ridge regression of log price on word and number tokens only, so each token has a
    multiplicative effect on the price. Estimates are clamped to the range of the training prices.
    """
    words_expr = r"regexp_extract_all(lower(concat_ws(' ', name, description)), r'[\p{L}\p{N}]+', 0)"
    tokenized = products.selectExpr(
        "product_id", "price", f"{SPLIT_ROLE_EXPR} AS role", f"{words_expr} AS words"
    )
    with cached(
        tokenized.filter("role = 'train'").selectExpr("words", "ln(price) label")
    ) as train:
        train_count, min_label, max_label, mean_label = train.selectExpr(
            "count(*)", "min(label)", "max(label)", "avg(label)"
        ).first()
        train_words = train.selectExpr("explode(words) AS word")
        vocab_size = train_words.selectExpr("approx_count_distinct(word)").first()[0]
        if vocab_size and min_label < max_label:
            num_features = max(FEATURES_PER_WORD * vocab_size, MIN_FEATURES)
            hashing_tf = HashingTF(inputCol="words", outputCol="features", binary=True)
            ridge = LinearRegression(
                regParam=PRIOR_PRODUCTS / train_count,
                standardization=False,
                solver="l-bfgs",
                tol=1e-3,
            )
            model = Pipeline(
                stages=[hashing_tf.setNumFeatures(num_features), ridge]
            ).fit(train)
            tokenized = model.transform(tokenized)
            log_price = f"greatest({min_label}D, least({max_label}D, prediction))"
        else:
            log_price = f"{mean_label or 0}D"
    return tokenized.selectExpr(
        "product_id", "price", "role", f"exp({log_price}) estimated_price"
    )
