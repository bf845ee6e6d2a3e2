"""Validate the JSON transaction log and parse each record's amount and timestamp.

A record's key is the account and its value looks like
`{"name":"ZORVIK12","amount":250,"time":"2024-03-05T09:30:00.120Z"}`.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    json_object_keys,
    lit,
    struct,
    substring_index,
    unix_millis,
    when,
)

from streamtables.functions.binding import bind_once, with_struct_fields
from streamtables.functions.instants import format_timestamp, parse_timestamp
from streamtables.functions.json_objects import (
    as_text,
    coerce_to_long,
    parse_strict_object,
)
from streamtables.operators.quarantine import (
    REASON,
    accepted_rows,
    materialize_checked,
    fail_on,
    rejected_rows,
)
from streamtables.operators.records import deduplicate_records
from streamtables.operators.slices import MIN_SLICE_ROWS, KeySlices, plan_slices
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, spread

# Matches the publisher's exact JSON layout when no string needs escaping.
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PUBLISHED_JSON_PATTERN = rf'\A\{{"name":{_UNESCAPED_STRING_PATTERN},"amount":-?(?:0|[1-9]\d{{0,17}}),"time":{_UNESCAPED_STRING_PATTERN}\}}\z'


def validate_transactions(log: DataFrame, strict: bool = False) -> DataFrame:
    """Add `payer`, `amount`, `made_at` and a rejection `reason`, which is null for valid records.

    The reason is the first match among null_key, null_value, not_json_object, no_amount,
    no_time and bad_time. With `strict`, a malformed value fails the job.
    """
    parsed = with_struct_fields(log, _transaction_fields())
    with_time = with_struct_fields(
        parsed, struct(parse_timestamp(col("time")).alias("made_at"))
    )
    parse_error = coalesce("flaw", when(col("made_at").isNull(), "bad_time"))
    validated = with_time.withColumn(REASON, parse_error).drop("flaw", "time")
    if strict:
        validated = fail_on(validated, col(REASON).isNotNull())
    return validated.withColumn(
        REASON, when(col("rec_key").isNull(), "null_key").otherwise(col(REASON))
    )


def parse_valid_records(
    log: DataFrame, *columns: str, strict: bool = False
) -> DataFrame:
    """Return `seq`, `account`, `amount` and `columns` for valid records, including duplicates.

    `columns` may include `ts`, `made_at` and `payer`.
    """
    valid = accepted_rows(validate_transactions(spread(log), strict))
    return valid.select("seq", col("rec_key").alias("account"), "amount", *columns)


def valid_transactions(
    log: DataFrame, *columns: str, strict: bool = False
) -> DataFrame:
    """Return the deduplicated output of `parse_valid_records` for a batch or a stream.

    Parsing comes first so that only typed columns are shuffled during deduplication.
    """
    return deduplicate_records(parse_valid_records(log, *columns, strict=strict))


def rejected_transactions(log: DataFrame, strict: bool = False) -> DataFrame:
    """Return deduplicated invalid records and their rejection reasons for a batch or a stream."""
    return deduplicate_records(
        rejected_rows(validate_transactions(spread(log), strict))
    )


def plan_account_slices(log: DataFrame, min_rows: int = MIN_SLICE_ROWS) -> KeySlices:
    """Split skewed accounts into `seq` ranges, planning on the raw log to avoid parsing JSON."""
    account_seqs = log.select(col("rec_key").alias("account"), "seq")
    return plan_slices(account_seqs, ["account"], ["seq"], min_rows=min_rows)


def write_typed_table(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw transaction log into a typed table and quarantine invalid records."""
    validated = materialize_checked(
        validate_transactions(spread(read_log(spark, source)), strict)
    )
    Snapshot(spark, quarantine).publish(deduplicate_records(rejected_rows(validated)))
    transactions = deduplicate_records(accepted_rows(validated)).select(
        "seq",
        col("rec_key").alias("account"),
        "payer",
        "amount",
        unix_millis("made_at").alias("epoch_ms"),
        format_timestamp("made_at").alias("time_text"),
    )
    return Snapshot(spark, output).publish(transactions)


def write_quarantine(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine invalid transaction records with their rejection reasons for later repair."""
    return Snapshot(spark, output).publish(
        rejected_transactions(read_log(spark, source), strict)
    )


@functools.cache
def _transaction_fields() -> Column:
    value = col("rec_value")
    matches_layout = value.rlike(_PUBLISHED_JSON_PATTERN)
    return when(matches_layout, _extract_fields_by_position(value)).otherwise(
        _parse_json_fields(value)
    )


def _extract_fields_by_position(value: Column) -> Column:
    """Extract fields from the publisher's layout by position, which is much cheaper than parsing."""
    amount = substring_index(substring_index(value, ',"time":', 1), ":", -1)
    return struct(
        lit(None).cast("string").alias("flaw"),
        substring_index(substring_index(value, '"', 4), '"', -1).alias("payer"),
        amount.try_cast("bigint").alias("amount"),
        substring_index(substring_index(value, '"', -2), '"', 1).alias("time"),
    )


def _parse_json_fields(value: Column) -> Column:
    """Extract fields with the JSON parser when a value does not match the publisher's layout."""

    def extract_fields(parsed: Column) -> Column:
        def is_missing(name: str) -> Column:
            # An object with duplicate keys cannot be a variant, so null does not imply missing.
            return parsed[name].isNull() & ~array_contains(
                json_object_keys(value), name
            )

        parse_error = (
            when(value.isNull(), "null_value")
            .when(parsed.isNull(), "not_json_object")
            .when(is_missing("amount"), "no_amount")
            .when(is_missing("time"), "no_time")
        )
        return struct(
            parse_error.alias("flaw"),
            as_text(parsed["name"]).alias("payer"),
            coerce_to_long(parsed["amount"]).alias("amount"),
            as_text(parsed["time"]).alias("time"),
        )

    return bind_once(
        parse_strict_object(value, ["name", "amount", "time"]), extract_fields
    )
