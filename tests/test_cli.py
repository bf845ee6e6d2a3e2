"""Tests for the command-line interface."""

import pytest

from streamtables.cli import build_parser, run_job
from streamtables.plans.catalogue import JOBS
from tests.support import append_log_file, collect_sorted_rows


def run_command(spark, command):
    return run_job(spark, build_parser().parse_args(command.split()))


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0
    assert "--show" in capsys.readouterr().out


def test_balance_stream_aggregates_generated_transactions(spark, tmp_path):
    generated = run_command(
        spark,
        f"transactions-generate --rows 60 --output {tmp_path}/t --log {tmp_path}/log",
    )
    balances = run_command(
        spark,
        f"balance-stream --source {tmp_path}/log --output {tmp_path}/balances --strict "
        f"--quarantine {tmp_path}/quarantine --state {tmp_path}/state --files-per-batch 1",
    )
    expected = generated.groupBy("account").sum("amount")
    assert collect_sorted_rows(
        balances.select("account", "balance")
    ) == collect_sorted_rows(expected)


def test_list_option_is_passed_to_job(spark, tmp_path):
    source = append_log_file(
        tmp_path / "lines", [(1, None, "ada,teal"), (2, None, "bo,red")]
    )
    statuses = run_command(
        spark,
        f"colour-lines-validate --source {source} --output {tmp_path}/choices "
        f"--quarantine {tmp_path}/quarantine --colours teal tan",
    )
    assert collect_sorted_rows(statuses.select("seq", "status")) == [
        (1, "accepted"),
        (2, "other_colour"),
    ]


def test_runs_query_by_name(spark, sample_dir, tmp_path, capsys):
    options = f"--data-dir {sample_dir} --output {tmp_path}"
    run_command(spark, f"query --name current_profiles {options} --show 1")
    assert "first_name" in capsys.readouterr().out
    with pytest.raises(ValueError, match="current_profiles"):
        run_command(spark, f"query --name nothing {options}")
