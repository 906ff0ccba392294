"""K-means as a DataFrame operator."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.runtime import checkpoint

SEED = 7


def assign_clusters(df: DataFrame, features_expr: str, num_clusters: int) -> DataFrame:
    """Add a zero-based `cluster` column by running k-means on the array `features_expr`.

    Rows with identical features are assigned to the same cluster.
    """
    features_df = checkpoint(
        df.withColumn("features", array_to_vector(expr(features_expr)))
    )
    if num_clusters < 2 or features_df.isEmpty():
        return features_df.selectExpr(*df.columns, "0 AS cluster")
    kmeans = KMeans(k=num_clusters, predictionCol="cluster", tol=0.01, seed=SEED)
    return kmeans.fit(features_df).transform(features_df).select(*df.columns, "cluster")
