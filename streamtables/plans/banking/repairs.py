"""Repair quarantined transactions with known formatting errors and replay them as new records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    regexp_replace,
    struct,
    timestamp_millis,
    translate,
    when,
)

from streamtables.functions.binding import bind_once, with_struct_fields
from streamtables.functions.instants import format_timestamp, parse_timestamp
from streamtables.functions.json_objects import (
    as_integer,
    as_text,
    parse_strict_object,
    with_text_field,
)
from streamtables.operators.quarantine import REASON, accepted_rows
from streamtables.operators.running import running_count, with_running
from streamtables.operators.slices import plan_slices
from streamtables.plans.banking.transactions import (
    validate_transactions,
    write_quarantine,
)
from streamtables.session import materialize
from streamtables.sources.outputs import BATCH_ID, BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.sources.schemas import RECORD_SCHEMA

_ZONE_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)\z"


def repair_records(records: DataFrame) -> DataFrame:
    """Return the records that are valid after repair, with the applied fixes listed in `repairs`.

    The fixes are "quotes" (single quotes in a value with no double quotes), "offset" (a timestamp
    with a time zone offset) and "epoch" (a timestamp given as 13-digit epoch milliseconds).
    """
    value = col("rec_value")
    is_single_quoted = ~value.contains('"') & value.contains("'")
    requoted = records.withColumns(
        {
            "quotes": when(is_single_quoted, "quotes"),
            "rec_value": when(is_single_quoted, translate(value, "'", '"')).otherwise(
                value
            ),
        }
    )

    def parse_time_field(parsed: Column) -> Column:
        text = as_text(parsed["time"])
        millis = as_integer(value, parsed, "time")
        parsed_as_utc = parse_timestamp(regexp_replace(text, _ZONE_OFFSET_PATTERN, "Z"))
        has_offset = text.rlike(_ZONE_OFFSET_PATTERN) & parsed_as_utc.isNotNull()
        return struct(
            when(has_offset, text.try_cast("timestamp")).alias("offset"),
            when(
                millis.between(10**12, 10**13 - 1), timestamp_millis(millis)
            ).alias("epoch"),
        )

    with_times = with_struct_fields(
        requoted, bind_once(parse_strict_object(value, ["time"]), parse_time_field)
    )
    timestamp = coalesce("offset", "epoch")
    applied_repairs = (
        when(col(name).isNotNull(), name) for name in ("quotes", "offset", "epoch")
    )
    normalized_value = with_text_field(value, "time", format_timestamp(timestamp))
    repaired = with_times.withColumns(
        {
            "repairs": concat_ws(",", *applied_repairs),
            "rec_value": when(timestamp.isNull(), value).otherwise(normalized_value),
        }
    )
    return accepted_rows(validate_transactions(repaired)).select(
        *records.columns, "repairs"
    )


def replay_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the output log of `replay_mended`: transaction records with lineage columns."""
    return BatchLog(
        spark, location, f"{RECORD_SCHEMA}, original_seq bigint, repairs string"
    )


def replay_mended(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Append repaired transactions to a replay log and keep the rest in quarantine.

    New `seq` values continue from the maximum across both logs. The job is idempotent: each
    record is replayed only once.
    """
    output_log = replay_log(spark, output)
    quarantined = write_quarantine(spark, source, quarantine)

    def get_pending_records() -> DataFrame:
        replayed_seqs = output_log.read().select(col("original_seq").alias("seq"))
        return quarantined.join(replayed_seqs, "seq", "left_anti")

    repaired = materialize(repair_records(get_pending_records().drop(REASON)), "mended")
    used_seqs = (
        read_log(spark, source).select("seq").union(output_log.read().select("seq"))
    )
    max_seq = used_seqs.agg(F.max("seq")).first()[0] or 0
    numbered = with_running(
        repaired, plan_slices(repaired, [], ["seq"]), {"place": running_count()}
    )
    seq_columns = {"original_seq": col("seq"), "seq": col("place") + max_seq}
    output_log.append(len(output_log.batch_ids()), numbered.withColumns(seq_columns))
    Snapshot(spark, quarantine).publish(get_pending_records())
    return output_log.read().drop(BATCH_ID)
