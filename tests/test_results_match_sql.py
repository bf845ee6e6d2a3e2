"""Compare each query with its reference SQL on the sample tables, including edge-case rows.

Streaming queries that support incremental input are covered in `test_stream_recovery`.
"""

import pytest

from streamtables.plans.banking import expected_sql as banking
from streamtables.plans.catalogue import QUERIES
from streamtables.plans.colours import expected_sql as colours
from streamtables.plans.logs import expected_sql as logs
from streamtables.plans.profiles import expected_sql as profiles
from streamtables.plans.purchases import expected_sql as purchases
from streamtables.plans.words import expected_sql as words
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    "word_count_backfill": words.DOCUMENT_WORD_COUNTS,
    "tokenize_lines": words.LINE_TOKENS,
    "word_count_changelog": words.RUNNING_WORD_COUNTS,
    "merge_word_count_load": words.MERGED_WORD_COUNTS,
    "encode_word_counts": words.ENCODED_WORD_COUNTS,
    "daily_top_words": words.TOP_WORDS_BY_DAY,
    "favourite_colour_backfill": colours.USERS_PER_COLOUR,
    "validate_colour_lines": colours.LINE_STATUSES,
    "current_user_colours": colours.USER_COLOURS,
    "colour_deltas": colours.CHOICE_DELTAS,
    "colour_count_changelog": colours.RUNNING_COLOUR_COUNTS,
    "colour_transitions": colours.COLOUR_MOVES,
    "daily_colour_standings": colours.STANDINGS_BY_DAY,
    "colour_share_forecast": colours.FORECAST_SHARES,
    "parse_transactions": banking.TYPED_TRANSACTIONS,
    "quarantine_transactions": banking.REJECTED_TRANSACTIONS,
    "publish_transactions": banking.PUBLISHED_RECORDS,
    "bank_balance_backfill": banking.ACCOUNT_TOTALS,
    "balance_changelog": banking.RUNNING_BALANCES,
    "daily_account_statements": banking.DAILY_STATEMENTS,
    "balance_resume_from_snapshot": banking.RESUMED_BALANCES,
    "overdraft_episodes": banking.OVERDRAFT_EPISODES,
    "ordered_balance_fold": banking.GUARDED_BALANCES,
    "balance_resend_exposure": banking.DUPLICATE_OVERCOUNTS,
    "balance_wraparounds": banking.OVERFLOWED_BALANCES,
    "balance_drawdown_fold": banking.DRAWDOWNS,
    "reconcile_published_balances": banking.BALANCE_DIFFERENCES,
    "repair_quarantined_transactions": banking.REPAIRED_TRANSACTIONS,
    "current_profiles": profiles.LIVE_PROFILES_WITH_FIELDS,
    "compact_profile_log": profiles.COMPACTED_LOG,
    "merge_profile_load": profiles.MERGE_OUTCOMES,
    "profile_history": profiles.PROFILE_VERSIONS,
    "profile_field_changes": profiles.FIELD_CHANGES,
    "linked_user_groups": profiles.USER_GROUPS,
    "user_overview": profiles.USER_OVERVIEW,
    "purchase_enrichment_backfill": purchases.LOGS_AS_OF_ARRIVAL,
    "purchase_enrichment_catch_up": purchases.TEXTS_WITH_CURRENT_PROFILES,
    "lookup_join_inner": purchases.PURCHASES_OF_LIVE_USERS,
    "lookup_join_derived_key": purchases.TRANSACTIONS_WITH_OWNERS,
    "asof_join_event_time": purchases.PROFILES_AS_OF_EVENT_TIME,
    "enrichment_drift": purchases.DRIFTED_PURCHASES,
    "unmatched_purchases": purchases.UNMATCHED_PURCHASES,
    "purge_deleted_users": purchases.PURGED_LOG,
    "decode_wire_records": logs.DECODED_RECORDS,
    "compact_wire_topics": logs.COMPACTED_TOPICS,
    "sequence_wire_records": logs.GLOBAL_ORDER,
    "unpack_wire_topics": logs.TOPIC_LOGS,
    "wire_split_keys": logs.MULTI_SHARD_KEYS,
    "wire_offset_gaps": logs.OFFSET_GAPS,
    "log_health_report": logs.LOG_HEALTH,
    "log_lateness_report": logs.LOG_LATENESS,
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, EXPECTED_SQL[name])
