"""Count the keys of a changing table by group, decrementing a count when a key leaves its group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streamtables.operators.regroup import DELTA
from streamtables.streaming.runs import StreamRun
from streamtables.streaming.tables import UpsertTable


def count_by_current_group(
    run: StreamRun, changelog: DataFrame, counts: UpsertTable
) -> None:
    """Maintain `counts`, a (group, count) table, from a stream of group memberships.

    Each `changelog` record assigns `rec_key` to the group `rec_value`, or to no group if null.
    The highest `seq` takes precedence, so late and duplicate records are safe. Every group that
    appears in a record is emitted, with a count of 0 if it has no remaining members.

    Each batch is pre-aggregated to one row per key and group before the shuffle, which a per-key
    stateful function could not do for a hot key.
    """
    group_col, count_col = counts.changes.columns
    schema = "rec_key string, rec_value string, seq bigint"
    members = run.table("members", schema, ["rec_key"], version_by="seq")

    def deduplicate_memberships(batch: DataFrame) -> DataFrame:
        return batch.groupBy("rec_key", "rec_value").agg(F.max("seq").alias("seq"))

    def update_counts(batch_id: int) -> None:
        zero_deltas = members.changes.batch(batch_id).withColumn(DELTA, lit(0))
        deltas = members.before_and_after(batch_id).unionByName(zero_deltas)
        group_deltas = deltas.filter(col("rec_value").isNotNull())
        counts.add(
            batch_id,
            group_deltas.withColumnsRenamed({"rec_value": group_col, DELTA: count_col}),
        )

    records = changelog.select("rec_key", "rec_value", "seq")
    run.upsert(
        "regroup",
        records,
        members,
        reduce=deduplicate_memberships,
        then=update_counts,
        writes=[counts.changes],
    )
