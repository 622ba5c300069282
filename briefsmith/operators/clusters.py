"""K-means clustering of the `embedding` column, initialized and fitted on all rows with MLlib."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.functions.draws import SEED
from briefsmith.runtime.session import run_concurrently

NUM_CLUSTERS = 16


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("_features", array_to_vector(F.col("embedding")))


def fit(
    df: DataFrame,
    k: int = NUM_CLUSTERS,
    max_iter: int = 100,
    tries: int = 3,
    seed: int = SEED,
) -> KMeansModel:
    """Fit `tries` models with at most `k` clusters and return the one with the lowest cost.

    `df` must not be empty.
    """
    features = _with_features(df).select("_features")

    def fit_model(trial: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct rows than clusters.
        params = {"k": k, "maxIter": max_iter, "seed": seed + trial, "solver": "row"}
        return KMeans(featuresCol="_features", predictionCol="cluster", **params).fit(
            features
        )

    models = run_concurrently(df.sparkSession, fit_model, range(tries))
    return min(models, key=lambda model: model.summary.trainingCost)


def assign(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add a `cluster` column with the ID of the nearest centroid."""
    return model.transform(_with_features(df)).drop("_features")


def means(clustered_df: DataFrame) -> DataFrame:
    """Return the `cluster`, `size` and `mean` embedding of each non-empty cluster."""
    mean = vector_to_array(Summarizer.mean(F.col("_features"))).alias("mean")
    return (
        _with_features(clustered_df)
        .groupBy("cluster")
        .agg(F.count("*").alias("size"), mean)
    )


def with_distance(clustered_df: DataFrame, cluster_means: DataFrame) -> DataFrame:
    """Add the squared `distance` from each row to its cluster mean.

    `cluster_means` has at most k rows, so it is safe to broadcast.
    """
    diffs = F.zip_with("embedding", "mean", lambda value, mean: value - mean)
    distance = F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    return clustered_df.join(F.broadcast(cluster_means), "cluster").withColumn(
        "distance", distance
    )
