"""Segment accounts by activity, typical amount and share of withdrawals, with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    struct,
)

from streamtables.plans.banking.transactions import valid_transactions
from streamtables.session import cached
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log

FEATURES = ("log_count", "log_size", "withdrawal_share")

# A feature with a lower standard deviation is constant up to rounding error and gets zero weight.
_MIN_STDDEV = 1e-9


def account_features(log: DataFrame) -> DataFrame:
    """Compute ln(1 + transaction count), mean ln(1 + |amount|) and withdrawal share per account."""
    amount = col("amount").cast("double")
    return (
        valid_transactions(log)
        .groupBy("account")
        .agg(
            log1p(count("*")).alias("log_count"),
            avg(log1p(F.abs(amount))).alias("log_size"),
            (count_if(amount < 0) / count("*")).alias("withdrawal_share"),
        )
    )


def fit_segments(
    features: DataFrame, model: Snapshot, segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on standardized features and save the centroids and scaling parameters."""
    account_count, *feature_stats = features.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaling = {
        name: {
            "mean": mean or 0.0,
            "weight": 1 / stddev if (stddev or 0) > _MIN_STDDEV else 0.0,
        }
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }
    centroids = [[0.0] * len(FEATURES)]
    if account_count:
        vectors = features.select(
            array_to_vector(array(*_scale_features(scaling))).alias("features")
        )
        # Only the row solver handles having fewer distinct points than segments.
        kmeans_model = KMeans(
            k=segments, seed=seed, maxIter=40, tol=0.01, solver="row"
        ).fit(vectors)
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    indexed_centroids = posexplode(lit(sorted(centroids))).alias("segment", "centre")
    model.publish(
        features.sparkSession.range(0, 1, 1, 1).select(indexed_centroids),
        scaling=scaling,
    )


def assign_segments(features: DataFrame, model: Snapshot) -> DataFrame:
    """Add `segment`, the ID of the nearest saved centroid. New accounts do not require a refit."""
    version = model.version()
    scaled_features = _scale_features(model.notes(version)["scaling"])
    candidates = [
        struct(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid)).alias(
                "distance"
            ),
            lit(segment).alias("segment"),
        )
        for segment, centroid in model.read(version).collect()
    ]
    return features.withColumn("segment", array_min(array(*candidates))["segment"])


def segment_accounts(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    *,
    segments: int = 5,
    reuse_model: bool = False,
) -> DataFrame:
    """Fit a segmentation model, or reuse the saved one, and write each account's segment."""
    model_snapshot = Snapshot(spark, model)
    with cached(account_features(read_log(spark, source))) as features:
        if not reuse_model:
            fit_segments(features, model_snapshot, segments)
        return Snapshot(spark, output).publish(
            assign_segments(features, model_snapshot)
        )


def _scale_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    return [
        (col(name) - scaling[name]["mean"]) * scaling[name]["weight"]
        for name in FEATURES
    ]
