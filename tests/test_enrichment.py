"""Tests for the purchase enrichment strategies with profile inserts, updates and deletes."""

from streamtables.plans.purchases import enrichment, live_enrichment
from streamtables.streaming.runs import TriggerConfig
from tests.support import (
    crash_on_commit,
    append_log_file,
    folder_paths,
    collect_sorted_rows,
)

PROFILES = [
    (1, "ada", "First=Ada"),
    (4, "ada", "First=Adaline"),
    (7, "cy", "First=Cy"),
    (9, "cy", None),
    (10, "di", "First=Di"),
    (11, "di", None),
]
PURCHASES = [
    (2, "ada", "Pears"),
    (3, "bo", "Plums"),
    (5, "ada", "Figs"),
    (6, "cy", "Lamp"),
    (8, "cy", "Atlas"),
    (12, "di", "Stool"),
]
EXPECTED_AS_OF_ARRIVAL = [
    ("inner", 2, "Purchase=Pears,UserInfo=[First=Ada]"),
    ("inner", 5, "Purchase=Figs,UserInfo=[First=Adaline]"),
    ("inner", 8, "Purchase=Atlas,UserInfo=[First=Cy]"),
    ("left", 2, "Purchase=Pears,UserInfo=[First=Ada]"),
    ("left", 3, "Purchase=Plums,UserInfo=null"),
    ("left", 5, "Purchase=Figs,UserInfo=[First=Adaline]"),
    ("left", 6, "Purchase=Lamp,UserInfo=null"),
    ("left", 8, "Purchase=Atlas,UserInfo=[First=Cy]"),
    ("left", 12, "Purchase=Stool,UserInfo=null"),
]


def run_enrichment_job(job, spark, base_dir, purchases, profiles, **options):
    sources = append_log_file(base_dir / "purchases", purchases), append_log_file(
        base_dir / "profiles", profiles
    )
    return job(
        spark, *sources, *folder_paths(base_dir, "inner", "left", "state"), **options
    )


def get_matched_profiles(logs, log_name):
    return collect_sorted_rows(
        logs.filter(logs.log_name == log_name).select("seq", "profile_seq")
    )


def test_backfill_joins_profiles_as_of_arrival_and_overwrites_output(spark, tmp_path):
    sources = append_log_file(tmp_path / "purchases", PURCHASES), append_log_file(
        tmp_path / "profiles", PROFILES
    )
    for _ in range(2):
        logs = enrichment.backfill_logs(
            spark, *sources, *folder_paths(tmp_path, "inner", "left")
        )
    assert (
        collect_sorted_rows(logs.select("log_name", "seq", "enriched"))
        == EXPECTED_AS_OF_ARRIVAL
    )


def test_stream_matches_backfill_when_purchases_lag_profiles(spark, tmp_path):
    job = live_enrichment.stream_in_step
    run_enrichment_job(job, spark, tmp_path, [], PROFILES)
    append_log_file(tmp_path / "purchases", PURCHASES[:2])
    logs = run_enrichment_job(
        job, spark, tmp_path, PURCHASES[1:], [], pace=TriggerConfig(files_per_batch=1)
    )
    assert (
        collect_sorted_rows(logs.select("log_name", "seq", "enriched"))
        == EXPECTED_AS_OF_ARRIVAL
    )


def test_catch_up_recovers_both_logs_after_crash_between_writes(spark, tmp_path):
    job = live_enrichment.stream_after_catch_up
    with crash_on_commit("left", after=True):
        run_enrichment_job(job, spark, tmp_path, PURCHASES[:2], PROFILES)
    logs = run_enrichment_job(
        job, spark, tmp_path, PURCHASES, [(13, "bo", "First=Bo"), (14, "di", "")]
    )

    assert get_matched_profiles(logs, "inner") == [(2, 4), (5, 4), (12, 14)]
    left_join_rows = get_matched_profiles(logs, "left")
    assert left_join_rows == [(2, 4), (3, None), (5, 4), (6, None), (8, None), (12, 14)]


def test_unsynchronised_stream_joins_latest_available_profile(spark, tmp_path):
    job = live_enrichment.stream_unsynchronised
    run_enrichment_job(job, spark, tmp_path, PURCHASES[:3], PROFILES[:1])
    logs = run_enrichment_job(job, spark, tmp_path, PURCHASES[2:], PROFILES[1:3])

    assert get_matched_profiles(logs, "inner") == [(2, 1), (5, 1), (6, 7), (8, 7)]
    assert get_matched_profiles(logs, "left") == [
        (2, 1),
        (3, None),
        (5, 1),
        (6, 7),
        (8, 7),
        (12, None),
    ]
