"""Registry of jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtables.plans.banking import (
    anomalies,
    balance_groups,
    balances,
    live_balances,
    overdrafts,
    payers,
    publishing,
    reconciliation,
    repairs,
    segments,
    transactions,
)
from streamtables.plans.banking import queries as banking_queries
from streamtables.plans.colours import choices, tallies
from streamtables.plans.colours import queries as colour_queries
from streamtables.plans.logs import delivery, wire
from streamtables.plans.logs import queries as log_queries
from streamtables.plans.profiles import current, history, overview
from streamtables.plans.profiles import queries as profile_queries
from streamtables.plans.purchases import (
    activity,
    audits,
    enrichment,
    live_enrichment,
    payments,
    recommendations,
    repeat_model,
)
from streamtables.plans.purchases import queries as purchase_queries
from streamtables.plans.words import counts, trends
from streamtables.plans.words import queries as word_queries
from streamtables.sources.outputs import Snapshot

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        word_queries,
        colour_queries,
        banking_queries,
        profile_queries,
        purchase_queries,
        log_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run the named query on a directory of tables and write its result."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    return Snapshot(spark, output).publish(QUERIES[name](spark, data_dir))


JOBS: dict[str, Callable[..., DataFrame]] = {
    "word-count-stream": counts.stream_counts,
    "word-count-backfill": counts.backfill_counts,
    "word-count-merge": counts.merge_load,
    "word-count-encode": counts.write_encoded_counts,
    "trending-words-stream": trends.stream_trends,
    "frequent-words-stream": trends.stream_frequent_words,
    "colour-lines-validate": choices.write_choice_log,
    "colour-count-stream": tallies.stream_counts,
    "colour-text-stream": tallies.stream_from_text_files,
    "colour-count-backfill": tallies.backfill_counts,
    "transactions-generate": publishing.generate_table,
    "transactions-publish": publishing.publish_entries,
    "transactions-parse": transactions.write_typed_table,
    "transactions-quarantine": transactions.write_quarantine,
    "transactions-repair": repairs.replay_mended,
    "payer-enrichment-stream": payers.stream_with_payers,
    "balance-reconcile": reconciliation.reconcile_balances,
    "balance-stream": live_balances.stream_balances,
    "balance-backfill": balances.backfill_balances,
    "balance-snapshot": live_balances.write_snapshot,
    "balance-resume": live_balances.resume_from_snapshot,
    "balance-updates-stream": live_balances.stream_coalesced_updates,
    "balance-bands-stream": balance_groups.stream_bands,
    "balance-by-colour-stream": balance_groups.stream_by_colour,
    "hourly-totals-stream": live_balances.stream_hourly_totals,
    "declined-withdrawals-stream": overdrafts.stream_declines,
    "overdrawn-accounts-stream": overdrafts.stream_overdrawn,
    "account-statements": balances.write_statements,
    "account-segments": segments.segment_accounts,
    "account-habits": anomalies.learn_habits,
    "unusual-transactions-stream": anomalies.stream_scores,
    "profile-table-stream": current.stream_table,
    "profile-merge": current.merge_load,
    "profile-history": history.write_history,
    "mail-domains-stream": current.stream_domain_counts,
    "user-overview": overview.write_overview,
    "enrichment-stream": live_enrichment.stream_in_step,
    "enrichment-catch-up": live_enrichment.stream_after_catch_up,
    "enrichment-unsynchronised": live_enrichment.stream_unsynchronised,
    "enrichment-backfill": enrichment.backfill_logs,
    "enrichment-repair-stream": live_enrichment.stream_repairs,
    "purchase-counts-stream": live_enrichment.stream_domain_counts,
    "purchase-sessions-stream": activity.stream_sessions,
    "purchase-payments-stream": payments.stream_matches,
    "purchases-purge": audits.purge_log,
    "rolling-buyers": activity.summarize_buyers,
    "repeat-purchases": repeat_model.score_buyers,
    "product-suggestions": recommendations.write_suggestions,
    "text-ingest-stream": delivery.stream_text_files,
    "log-dedup-stream": delivery.stream_first_copies,
    "log-compact": current.compact_log,
    "log-shard": delivery.write_shards,
    "log-relay": delivery.relay_to_topic,
    "dump-decode": wire.decode_dump,
    "dump-compact": wire.compact_dump,
    "dump-sequence": wire.sequence_dump,
    "dump-unpack": wire.unpack_dump,
    "dump-archive-stream": wire.stream_archive,
    "query": run_query,
}
