"""Batch boundaries, restarts and crashes do not change what a stream ends up with.

Each query gets the sample tables in three instalments and is restarted for every one. During the
second it dies after writing output and before recording its progress.
"""

import inspect
from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from streamtables.plans.banking import expected_sql as banking
from streamtables.plans.catalogue import QUERIES
from streamtables.plans.colours import expected_sql as colours
from streamtables.plans.logs import expected_sql as logs
from streamtables.plans.profiles import expected_sql as profiles
from streamtables.plans.purchases import expected_sql as purchases
from streamtables.plans.words import expected_sql as words
from tests.support import assert_matches_sql, at, crash_on_commit, append_log_file

EXPECTED_SQL = {
    "word_count_stream": words.LINE_WORD_COUNTS,
    "stream_trending_words": words.TRENDING_WORDS,
    "favourite_colour_stream": colours.USERS_PER_COLOUR,
    "bank_balance_stream": banking.ACCOUNT_TOTALS_AS_JSON,
    "stream_hourly_account_totals": banking.HOURLY_TOTALS,
    "stream_balance_bands": banking.BALANCE_BANDS,
    "stream_balance_by_colour": banking.BALANCES_BY_COLOUR,
    "stream_declined_withdrawals": banking.DECLINED_WITHDRAWALS,
    "stream_overdrawn_accounts": banking.OVERDRAWN_ACCOUNTS,
    "stream_payer_enrichment": banking.PAYER_PROFILES,
    "stream_profile_table": profiles.LIVE_PROFILES,
    "stream_mail_domain_counts": profiles.USERS_PER_DOMAIN,
    "purchase_enrichment_stream": purchases.TEXTS_AS_OF_ARRIVAL,
    "stream_late_profile_repair": purchases.REPAIRED_PURCHASES,
    "stream_enriched_purchase_counts": purchases.PURCHASES_PER_DOMAIN_AND_DAY,
    "stream_purchase_sessions": purchases.PURCHASE_SESSIONS,
    "stream_match_purchase_payments": purchases.NEAREST_PAYMENTS,
    "stream_archive_records": logs.ARCHIVE_CONTENTS,
    "stream_dedup_retries": logs.DEDUPLICATED_RECORDS,
}
REQUIRED_ORDER_COLUMNS = {
    "stream_declined_withdrawals": "seq",
    "purchase_enrichment_stream": "seq",
    "stream_late_profile_repair": "seq",
    "stream_enriched_purchase_counts": "seq",
    "stream_payer_enrichment": "ts",
}
FILE_SINK_JOBS = {"stream_archive_records", "stream_dedup_retries"}

LOGS_WITH_DUPLICATES = ("transaction_log", "profile_log", "purchase_log")
# The first bound falls among the odd rows, between a purchase and the profile that repairs it.
BATCH_BOUNDS = {
    "seq": (-(2**63), 109, 250_000_000_000, 2**63 - 1),
    "ts": [at(days=days).replace(tzinfo=UTC) for days in (-999, 10, 30, 999)],
}


def make_input_batch(
    name: str, table: pa.Table, number: int, order: str | None
) -> pa.Table:
    if not order or "seq" not in table.column_names:
        part = table.take(list(range(number, len(table), 3)))
        delivered = table.take([0, 3, 6])
    else:
        low, high = BATCH_BOUNDS[order][number : number + 2]
        part = table.filter((pc.field(order) >= low) & (pc.field(order) < high))
        delivered = table.filter(pc.field(order) < low).slice(0, 20)
    return pa.concat_tables([part, delivered]) if name in LOGS_WITH_DUPLICATES else part


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_stream_survives_restarts_and_a_crash(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    query = QUERIES[name]
    inbox = tmp_path / "inbox"
    work = tmp_path / "work"
    monkeypatch.setattr(inspect.getmodule(query), "work_folder", lambda *_: str(work))

    def run_after_instalment(number: int):
        for table in (
            "text_lines",
            "colour_lines",
            "wire_records",
            *LOGS_WITH_DUPLICATES,
        ):
            whole = pq.read_table(Path(sample_dir, f"{table}.parquet"))
            part = make_input_batch(
                table, whole, number, REQUIRED_ORDER_COLUMNS.get(name)
            )
            append_log_file(inbox / f"{table}.parquet", part)
        return query(spark, str(inbox))

    run_after_instalment(0)
    if name in FILE_SINK_JOBS:
        run_after_instalment(1)
        for progress in work.glob("state/checkpoints/*/commits/*1*"):
            progress.unlink()
    else:
        with crash_on_commit(after=True):
            run_after_instalment(1)
    assert_matches_sql(run_after_instalment(2), sample_dir, EXPECTED_SQL[name])
