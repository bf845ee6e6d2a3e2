"""Recommend products based on the purchases of similar buyers.

Implicit matrix factorisation learns a latent vector per buyer from all buyer-product pairs, and
k-means clusters the vectors. Every product a buyer has not purchased is a candidate, ranked by
buyer count within their cluster, then by overall buyer count. Products are identified by their
overall popularity `rank` to avoid shuffling the product text. Each step is linear in the number
of distinct buyer-product pairs.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, explode, lit, sequence, when

from streamtables.operators.joins import lookup_join
from streamtables.operators.ranking import top_per_group
from streamtables.operators.records import (
    filter_complete_records,
    sent_before,
    get_lookback_start,
)
from streamtables.operators.running import running_count, with_running
from streamtables.operators.slices import plan_slices
from streamtables.session import cached, materialize, get_shuffle_partitions
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log


def recommend_products(
    purchases: DataFrame,
    places: int = 5,
    num_factors: int = 16,
    max_clusters: int = 200,
) -> DataFrame:
    """Return each buyer's top `places` products that they have not purchased, ranked by `place`.

    The number of clusters grows with the square root of the buyer count, up to `max_clusters`.
    """
    pairs = filter_complete_records(purchases).select(
        "rec_key", col("rec_value").alias("product")
    )
    distinct_pairs = materialize(pairs.distinct(), "bought-products")
    catalogue = _rank_by_count(distinct_pairs, [], "product", "rank").drop("count")
    buyers = _rank_by_count(distinct_pairs, [], "rec_key", "buyer")
    indexed_pairs = distinct_pairs.join(catalogue, "product").join(buyers, "rec_key")
    interactions = materialize(indexed_pairs.select("buyer", "rank"), "owned-products")

    num_clusters = min(max_clusters, math.isqrt(buyers.count() // 4))
    clustered_buyers = materialize(
        buyers.join(_cluster_buyers(interactions, num_factors, num_clusters), "buyer"),
        "tastes",
    )
    scores = _score_candidates(interactions, clustered_buyers, places).filter(
        col("rank") <= catalogue.count()
    )
    sort_order = [asc_nulls_last("taste_rank"), asc("rank")]
    top_products = top_per_group(scores, ["buyer"], sort_order, places).join(
        buyers, "buyer"
    )
    recommendations = materialize(
        top_products.select("rec_key", "place", "rank"), "suggested-products"
    )
    joined = lookup_join(
        recommendations,
        catalogue,
        plan_slices(recommendations, ["rank"], ["rec_key"]),
        "inner",
    )
    return joined.select("rec_key", "place", "product")


def write_suggestions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    places: int = 5,
    held_out_days: int = 0
) -> DataFrame:
    """Write product recommendations as a lookup table keyed by user.

    The log's last `held_out_days` days are excluded from training so they can be used for evaluation.
    """
    log = read_log(spark, source)
    train_df = log.filter(sent_before(get_lookback_start(log, held_out_days)))
    return Snapshot(spark, output).publish_sorted(
        recommend_products(train_df, places), [], ["rec_key", "place"]
    )


def _rank_by_count(
    df: DataFrame, partition_cols: list[str], item_col: str, rank_col: str
) -> DataFrame:
    """Rank items in each partition from 1 by descending row `count`, breaking ties by `item_col`."""
    counts = (
        df.groupBy(*partition_cols, item_col).count().withColumn("fewer", -col("count"))
    )
    with cached(counts):
        slices = plan_slices(counts, partition_cols, ["fewer", item_col])
        ranked = with_running(counts, slices, {rank_col: running_count()})
        return materialize(ranked.drop("fewer"), "ranked")


def _cluster_buyers(
    interactions: DataFrame, num_factors: int, num_clusters: int
) -> DataFrame:
    """Assign each `buyer` a cluster ID (`taste`) using k-means on normalised ALS user factors."""
    if num_clusters < 2:
        return interactions.select("buyer", lit(0).alias("taste")).distinct()
    als = ALS(rank=num_factors, maxIter=6, implicitPrefs=True, alpha=5.0, seed=0)
    als.setUserCol("buyer").setItemCol("rank")
    als.setNumBlocks(get_shuffle_partitions(interactions.sparkSession))
    user_factors = als.fit(interactions.withColumn("rating", lit(1.0))).userFactors
    vectors = user_factors.select(
        col("id").alias("buyer"), array_to_vector("features").alias("raw")
    )
    unit_vectors = Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    kmeans_model = KMeans(k=num_clusters, maxIter=8, predictionCol="taste", seed=0).fit(
        unit_vectors
    )
    return kmeans_model.transform(unit_vectors).select("buyer", "taste")


def _score_candidates(
    interactions: DataFrame, buyers: DataFrame, places: int
) -> DataFrame:
    """Return each buyer's candidate products with their in-cluster rank (`taste_rank`), if any.

    For a buyer with n products, the top n + `places` of any ranking include at least `places`
    unpurchased ones, so considering only those gives the same result as scoring the full catalogue.
    """
    clustered_interactions = interactions.join(buyers.select("buyer", "taste"), "buyer")
    cluster_rankings = _rank_by_count(
        clustered_interactions, ["taste"], "rank", "taste_rank"
    ).drop("count")
    slices = plan_slices(interactions, ["buyer"], ["rank"])
    numbered = with_running(clustered_interactions, slices, {"nth": running_count()})
    max_rank = col("nth") + places
    top_ranks = explode(
        sequence(when(col("nth") == 1, 1).otherwise(max_rank), max_rank)
    )
    candidate_ranks = materialize(
        numbered.select("buyer", "taste", top_ranks.alias("taste_rank")), "wanted"
    )

    cluster_candidates = candidate_ranks.join(
        cluster_rankings, ["taste", "taste_rank"]
    ).drop("taste")
    global_candidates = candidate_ranks.select("buyer", col("taste_rank").alias("rank"))
    grouped = cluster_candidates.unionByName(
        global_candidates, allowMissingColumns=True
    ).groupBy("buyer", "rank")
    candidates = grouped.agg(F.min("taste_rank").alias("taste_rank"))
    return candidates.join(interactions, ["buyer", "rank"], "left_anti")
