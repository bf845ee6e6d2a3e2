"""Enrich transactions with the profile of the payer named in the record value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from streamtables.functions.binding import bind_once
from streamtables.functions.json_objects import as_text, parse_strict_object
from streamtables.operators.joins import asof_join
from streamtables.plans.purchases.enrichment import unpack_profile
from streamtables.sources.outputs import BATCH_ID, BatchLog
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.joins import ORIGINAL_KEY, VERSION, stream_with_versions
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun


def payer_key() -> Column:
    """Return the lowercased `name` string from the JSON object in `rec_value`, if present."""
    parsed = parse_strict_object(col("rec_value"), ["name"])
    return lower(bind_once(parsed, lambda fields: as_text(fields["name"])))


def stream_with_payers(
    spark: SparkSession,
    transactions: str,
    profiles: str,
    output: str,
    state: str,
    *,
    lookup_key: Column | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each transaction to its payer's profile as of the transaction's send time.

    `lookup_key` derives the join key from `rec_key` and `rec_value`; it defaults to the name in
    the value. Records keep their original key, and unmatched records are retained.
    """
    schema = f"{RECORD_SCHEMA}, lookup_key string, profile string, profile_seq bigint"
    output_log = BatchLog(spark, output, schema)
    join_key = payer_key() if lookup_key is None else lookup_key
    column_renames = {
        "rec_key": "lookup_key",
        ORIGINAL_KEY: "rec_key",
        "purchase": "rec_value",
    }

    def enrich_batch(
        facts: DataFrame, versions: DataFrame, batch_id: int, size: int | None
    ) -> None:
        joined = unpack_profile(
            asof_join(facts, {VERSION: versions}, at="ts", size=size), VERSION
        )
        output_log.append(batch_id, joined.withColumnsRenamed(column_renames))

    with StreamRun(spark, state, pace) as run:
        stream_with_versions(
            run,
            transactions,
            profiles,
            enrich_batch,
            [output_log],
            at="ts",
            lookup_key=join_key,
        )
    return output_log.read().drop(BATCH_ID)
