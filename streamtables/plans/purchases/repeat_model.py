"""Predict each buyer's probability of a repeat purchase within a prediction horizon.

Outcomes after the cutoff are unknown at prediction time, so the model is trained one horizon
earlier, where labels are available, and then applied to the same features as of the cutoff.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    lit,
    log1p,
    unix_date,
    when,
)

from streamtables.functions.instants import DAY_SECONDS, to_utc_date
from streamtables.operators.records import (
    filter_complete_records,
    deduplicate_records,
    get_lookback_start,
)
from streamtables.session import cached
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log

# Half-lives, in days, for the exponentially decayed counts of active days.
_HALF_LIVES = (4, 14)


def daily_purchase_counts(log: DataFrame) -> DataFrame:
    """Count `purchases` per buyer and `day`, expressed as days since the Unix epoch."""
    deduplicated = deduplicate_records(filter_complete_records(log).drop("rec_value"))
    day = unix_date(to_utc_date("ts")).alias("day")
    return deduplicated.groupBy("rec_key", day).agg(count("*").alias("purchases"))


def build_buyer_features(daily_counts: DataFrame, cutoff_day: int) -> DataFrame:
    """Build pre-cutoff features and the repeat-purchase label for buyers seen before `cutoff_day`."""
    before_cutoff = col("day") < cutoff_day
    age_days = when(before_cutoff, cutoff_day - col("day"))
    prior_count = F.sum(when(before_cutoff, col("purchases")))
    features = [
        F.log(prior_count),
        F.log(count(age_days)),
        F.log(F.min(age_days)),
        F.log(F.max(age_days)),
        *(log1p(F.sum(F.pow(0.5, age_days / half_life))) for half_life in _HALF_LIVES),
    ]
    buyers = daily_counts.groupBy("rec_key").agg(
        prior_count.alias("prior_count"),
        bool_or(~before_cutoff).alias("bought_again"),
        array(*features).alias("features"),
    )
    return buyers.dropna(subset="prior_count")


def train(
    daily_counts: DataFrame, cutoff_day: int, horizon_days: int, model: Snapshot
) -> None:
    """Fit a logistic regression on purchases before `cutoff_day` only, and store its coefficients.

    Labels come from the last horizon of the history, or from its second half if that is shorter,
    in which case the odds are scaled up to the full horizon. Unless both classes are present, the
    model falls back to odds of `prior_count` to one and records `learned=False` in its metadata.
    """
    history = daily_counts.filter(col("day") < cutoff_day)
    first_day = history.agg(coalesce(F.min("day"), lit(cutoff_day))).first()[0]
    outcome_days = max(1, min(horizon_days, (cutoff_day - first_day) // 2))
    train_df = build_buyer_features(history, cutoff_day - outcome_days).select(
        array_to_vector("features").alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    intercept, weights = 0.0, [1.0]
    with cached(train_df):
        if has_both_classes := train_df.select("label").distinct().count() == 2:
            lr_model = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(
                train_df
            )
            intercept = lr_model.intercept + math.log(horizon_days / outcome_days)
            weights = lr_model.coefficients.toArray().tolist()
    coefficients = daily_counts.sparkSession.range(0, 1, 1, 1).select(
        lit(intercept).alias("intercept"),
        lit(weights).cast("array<double>").alias("weights"),
    )
    model.publish(coefficients, learned=has_both_classes, outcome_days=outcome_days)


def predict_probability(features: Column, model: Snapshot) -> Column:
    """Compute the repeat-purchase probability from the stored model's coefficients."""
    intercept, weights = model.read().first()
    terms = (features[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def score_buyers(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    *,
    horizon_days: int = 14,
    held_out_days: int = 0,
) -> DataFrame:
    """Train and store a repeat-purchase model, and write each buyer's probability.

    The log's last `held_out_days` days are excluded from both training and features. They only
    populate the `bought_again` label, which can be used to evaluate the predictions.
    """
    log = read_log(spark, source)
    model_snapshot = Snapshot(spark, model)
    cutoff_day = get_lookback_start(log, held_out_days) // DAY_SECONDS
    with cached(daily_purchase_counts(log)) as daily_counts:
        train(daily_counts, cutoff_day, horizon_days, model_snapshot)
        probability = predict_probability(col("features"), model_snapshot)
        scored = (
            build_buyer_features(daily_counts, cutoff_day)
            .withColumn("probability", probability)
            .drop("features")
        )
        return Snapshot(spark, output).publish(scored)
