"""Match purchases to the withdrawals that paid for them; both streams may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from streamtables.functions.instants import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    micros_between,
)
from streamtables.operators.joins import asof_join
from streamtables.operators.records import filter_complete_records, deduplicate_records
from streamtables.plans.banking.transactions import parse_valid_records
from streamtables.session import cached
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

# Events are bucketed into periods as long as the tolerance, so matches are at most one period apart.
_PERIOD_KEYS = ["period", "rec_key"]
_EVENT_SCHEMA = "period bigint, rec_key string, seq bigint, ts timestamp"
_MATCH_COLUMNS = ["gap_micros", "payment_seq", "amount"]


def match_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the output table of `stream_matches`. Its `changes` also include superseded matches."""
    schema = f"{_EVENT_SCHEMA}, gap_micros bigint, payment_seq bigint, amount bigint"
    return UpsertTable(spark, location, schema, [*_PERIOD_KEYS, "seq"])


def stream_matches(
    spark: SparkSession,
    purchases: str,
    transactions: str,
    output: str,
    state: str,
    *,
    reach_seconds: int = HOUR_SECONDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally match each purchase to its buyer's nearest withdrawal by event time.

    The join key is the lower-cased account key. A withdrawal must be within the `reach_seconds`
    tolerance and may match several purchases; ties are broken by lowest seq. State never expires,
    so a closer withdrawal updates a match no matter how late it arrives.
    """
    run = StreamRun(spark, state, pace)
    tolerance_micros = run.remember("reach_seconds", reach_seconds) * MICROS_PER_SECOND
    matches = match_table(spark, output)
    withdrawals = run.table(
        "withdrawals", f"{_EVENT_SCHEMA}, amount bigint", [*_PERIOD_KEYS, "seq"]
    )
    is_purchase = col("amount").isNull()

    def match_batch(events: DataFrame, batch_id: int) -> None:
        new_purchases = events.filter(is_purchase)
        new_withdrawals = events.filter(~is_purchase)
        withdrawals.upsert(batch_id, new_withdrawals)
        affected_matches = matches.read(
            batch_id - 1, among=_neighbouring_period_keys(new_withdrawals)
        )
        purchases_to_match = new_purchases.withColumn("is_new", lit(True)).unionByName(
            affected_matches.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        candidates = new_withdrawals.unionByName(
            withdrawals.read(
                batch_id - 1, among=_neighbouring_period_keys(new_purchases)
            )
        )
        first_per_timestamp = candidates.groupBy("rec_key", "ts").agg(
            F.min("seq").alias("seq"), min_by("amount", "seq").alias("amount")
        )
        with cached(first_per_timestamp) as payments, cached(purchases_to_match):
            joined = asof_join(
                purchases_to_match,
                {"before": payments},
                at="ts",
                following={"after": "before"},
            )
            matches.upsert(
                batch_id, _select_new_or_improved_matches(joined, tolerance_micros)
            )

    with run:
        debits = parse_valid_records(run.read(transactions), "ts").filter(
            col("amount") < 0
        )
        combined = (
            filter_complete_records(run.read(purchases))
            .drop("rec_value")
            .unionByName(
                debits.withColumn("rec_key", lower("account")).drop("account"),
                allowMissingColumns=True,
            )
        )
        events = deduplicate_records(
            combined.withColumn("side", is_purchase), ["side", "seq"]
        ).drop("side")
        period = floor(unix_seconds("ts") / (tolerance_micros / MICROS_PER_SECOND))
        logs = [matches.changes, withdrawals.changes]
        run.each_batch("match", events.withColumn("period", period), match_batch, logs)
    return matches.read().drop("period")


def _neighbouring_period_keys(events: DataFrame) -> DataFrame:
    periods = explode(sequence(col("period") - 1, col("period") + 1))
    return events.select(periods.alias("period"), "rec_key")


def _select_new_or_improved_matches(
    joined: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Pick the closest of the stored, `before` and `after` matches; return new or changed rows."""

    def build_candidate(side: str) -> Column:
        gap_micros = F.abs(micros_between("ts", f"{side}.ts"))
        fields = gap_micros, col(f"{side}.seq"), col(f"{side}.amount")
        return when(
            gap_micros <= tolerance_micros,
            struct(*(f.alias(name) for f, name in zip(fields, _MATCH_COLUMNS))),
        )

    stored_match = when(col("payment_seq").isNotNull(), struct(*_MATCH_COLUMNS))
    best_matches = joined.withColumn(
        "best", least(stored_match, build_candidate("before"), build_candidate("after"))
    )
    changed = best_matches.filter(col("is_new") | ~col("best").eqNullSafe(stored_match))
    return changed.select(*_PERIOD_KEYS, "seq", "ts", "best.*")
