"""Customer segmentation using k-means clustering instead of fixed rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from fareweather import datasets
from fareweather.functions.numbers import round_float_noise
from fareweather.functions.trips import amount_spent
from fareweather.operators.marts import CUSTOMER_KEY, filter_customer_trips
from fareweather.operators.sampling import SEED
from fareweather.session import materialize

# K-means can converge to a poor local optimum. Try up to this many initialisations, retrying while
# a cluster is empty or the within-cluster variance exceeds this share of the total.
_MAX_INITIALISATIONS = 6
_ACCEPTED_VARIANCE_SHARE = 0.55


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 4,
    min_trips: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers with k-means on standardised spending, tipping rate and log trip count."""
    customers = (
        filter_customer_trips(datasets.read_valid_trips(spark, data_dir))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("num_trips"),
            avg(amount_spent()).alias("avg_spent"),
            avg((col("tip_amount") > 0).cast("int")).alias("tipped_share"),
        )
        .filter(col("num_trips") >= min_trips)
    )
    # A NaN tip makes a customer's spending NaN. Treat it as missing and impute the mean below.
    avg_spent = when(F.abs("avg_spent") < float("inf"), round_float_noise("avg_spent"))
    features = [avg_spent, col("tipped_share"), log("num_trips")]
    observation = Observation()
    customers = customers.observe(
        observation,
        count("*").alias("customers"),
        *(avg(feature).alias(f"mean{i}") for i, feature in enumerate(features)),
        *(
            stddev_pop(feature).alias(f"spread{i}")
            for i, feature in enumerate(features)
        ),
    )
    customers = materialize(customers, "customers")
    stats = observation.get
    scaled_features = [
        zeroifnull((feature - stats[f"mean{i}"]) / stats[f"spread{i}"])
        for i, feature in enumerate(features)
        if stats[f"spread{i}"]
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    total_sum_of_squares = stats["customers"] * len(scaled_features)
    return (
        _fit_best_k_means(features_df, segments, total_sum_of_squares, seed)
        .transform(features_df)
        .drop("features")
    )


def _fit_best_k_means(
    features_df: DataFrame, k: int, total_sum_of_squares: float, seed: int
) -> KMeansModel:
    candidates = []
    for attempt in range(_MAX_INITIALISATIONS):
        k_means = KMeans(k=k, seed=seed + attempt, maxIter=200, predictionCol="segment")
        model = k_means.fit(features_df)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        within_cluster_share = model.summary.trainingCost / total_sum_of_squares
        candidates.append((num_empty_clusters, within_cluster_share, model))
        if not num_empty_clusters and within_cluster_share <= _ACCEPTED_VARIANCE_SHARE:
            break
    return min(candidates, key=lambda candidate: candidate[:2])[2]
