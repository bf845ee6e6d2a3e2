"""Score incoming transactions for anomalies against each account's baseline profile.

Size is ln(1 + |amount|) and is assumed to be normally distributed per account. Pace is the
probability that a transaction follows another from the same account within a clock hour, so bursts
are not anomalous for accounts that often have them. Profiles with little history are smoothed
towards the population prior, weighted as `_PRIOR_WEIGHT` transactions. New accounts use the prior.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    hypot,
    lit,
    log1p,
    sqrt,
    var_pop,
    zeroifnull,
)

from streamtables.functions.instants import HOUR_SECONDS, period_start
from streamtables.operators.joins import lookup_join
from streamtables.operators.records import sent_before, get_lookback_start
from streamtables.operators.running import running_count, with_running
from streamtables.operators.slices import plan_slices
from streamtables.plans.banking.transactions import valid_transactions
from streamtables.session import cached
from streamtables.sources.outputs import BATCH_ID, BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.ordered import RecordOrder, foreach_range
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun

_PRIOR_WEIGHT = 3.0
_MIN_SIZE_STDDEV = 0.1
_MIN_FOLLOW_PROBABILITY = 0.001
# Broad prior for a log with no history, so that few transactions are flagged.
_COLD_START_DEFAULTS = {"usual_size": 5.0, "size_variance": 9.0, "follow_chance": 0.5}
# The hour is the leading key so that reads can skip the stored counts of past hours.
_ACCOUNT_HOUR = ["hour_start", "account"]


def learn_habits(
    spark: SparkSession, source: str, model: str, *, open_days: int = 7
) -> DataFrame:
    """Fit each account's size and pace profile, excluding the last `open_days` days."""
    log = read_log(spark, source)
    cutoff = get_lookback_start(log, open_days)
    by_account = valid_transactions(log.filter(sent_before(cutoff)), "ts").groupBy(
        "account"
    )
    active_hours = count_distinct(period_start("ts", HOUR_SECONDS))
    account_stats = by_account.agg(
        count("*").alias("history_count"),
        avg(_size()).alias("usual_size"),
        var_pop(_size()).alias("size_variance"),
        (1 - active_hours / count("*")).alias("follow_chance"),
    )
    with cached(account_stats):
        population_stats = account_stats.agg(
            avg("usual_size").alias("usual_size"),
            (avg("size_variance") + var_pop("usual_size")).alias("size_variance"),
            avg("follow_chance").alias("follow_chance"),
        )
        priors = population_stats.fillna(_COLD_START_DEFAULTS).first().asDict()
        weight = col("history_count") / (col("history_count") + _PRIOR_WEIGHT)
        smoothed = {
            name: weight * col(name) + (1 - weight) * prior
            for name, prior in priors.items()
        }
        default_profile = {**priors, "history_count": 0}
        profiles = account_stats.withColumns(smoothed)
        return Snapshot(spark, model).publish(
            profiles, cut=cutoff, newcomer=default_profile
        )


def with_anomaly_scores(transactions: DataFrame, threshold: float) -> DataFrame:
    """Add anomaly scores to transactions enriched with their account profile and `place_in_hour`.

    `size_score` is a z-score. `pace_score` maps the probability of reaching that hourly count to
    the same scale, and is 0 for an hour's first transaction. `score` is the Euclidean norm of the
    two, and `unusual` flags scores at or above `threshold`.
    """
    size_stddev = greatest(sqrt("size_variance"), lit(_MIN_SIZE_STDDEV))
    follow_probability = greatest("follow_chance", lit(_MIN_FOLLOW_PROBABILITY))
    size_score = (_size() - col("usual_size")) / size_stddev
    pace_score = sqrt(2 * (col("place_in_hour") - 1) * F.log(1 / follow_probability))
    score = hypot(size_score, pace_score)
    return transactions.withColumns(
        {
            "usual_amount": expm1("usual_size"),
            "size_score": size_score,
            "pace_score": pace_score,
            "score": score,
            "unusual": score >= threshold,
        }
    )


def score_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the output log of `stream_scores`."""
    schema = (
        "seq bigint, account string, ts timestamp, amount bigint, history_count bigint, "
        "usual_amount double, place_in_hour bigint, size_score double, pace_score double, "
        "score double, unusual boolean"
    )
    return BatchLog(spark, path, schema)


def stream_scores(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    state: str,
    *,
    threshold: float = 4.0,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute anomaly scores for all transactions sent at or after the training cutoff.

    A restart loads the latest model but keeps the original cutoff, so no transaction is skipped.
    """
    snapshot = Snapshot(spark, model)
    version = snapshot.version()
    profiles = snapshot.read(version)
    metadata = snapshot.notes(version)
    run = StreamRun(spark, state, pace)
    scores = score_log(spark, output)
    hourly_counts = run.table(
        "hours", "account string, hour_start timestamp, seen bigint", _ACCOUNT_HOUR
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates = {"place_in_hour": running_count()}
        slices = plan_slices(batch, _ACCOUNT_HOUR, ["seq"])
        previous_counts = hourly_counts.read(
            batch_id - 1, among=batch.select(*_ACCOUNT_HOUR)
        )
        ranked = lookup_join(
            with_running(batch, slices, aggregates), previous_counts, slices, "left"
        )
        ranked = ranked.withColumn(
            "place_in_hour", col("place_in_hour") + zeroifnull("seen")
        )
        enriched = lookup_join(
            ranked, profiles, plan_slices(batch, ["account"], ["seq"]), "left"
        )
        scores.append(
            batch_id,
            with_anomaly_scores(enriched.fillna(metadata["newcomer"]), threshold),
        )
        hourly_counts.add(batch_id, batch.withColumn("seen", lit(1)))

    def read_transactions(ingest_run: StreamRun) -> DataFrame:
        recent = valid_transactions(
            ingest_run.read(source).filter(~sent_before(cutoff)), "ts"
        )
        return recent.withColumn("hour_start", period_start("ts", HOUR_SECONDS))

    with run:
        cutoff = run.remember("cut", metadata["cut"])
        foreach_range(
            run,
            read_transactions,
            RecordOrder("account"),
            score_batch,
            [scores, hourly_counts.changes],
        )
    return scores.read().drop(BATCH_ID)


def _size() -> Column:
    return log1p(F.abs(col("amount").cast("double")))
