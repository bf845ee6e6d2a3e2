"""Tests that file-writing operators return the same result when failed tasks are retried."""

import pytest
from pyspark import TaskContext

from streamtables.llm import queries
from tests.support import collect_sorted_rows


def fail_first_attempts(map_in_arrow):
    """Wrap `mapInArrow` to fail each task's first attempt after all work, including file writes."""

    def flaky_map_in_arrow(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("failure made for the test")

        return map_in_arrow(df, run_attempt, schema)

    return flaky_map_in_arrow


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_decontamination,
        queries.warc_round_trip,
        queries.huffman_token_files,
        queries.mixture_packing,
    ],
)
def test_ignores_output_of_failed_task_attempts(spark, corpus_dir, monkeypatch, query):
    baseline_df = query(spark, corpus_dir)
    expected = collect_sorted_rows(baseline_df)
    dataframe_class = type(baseline_df)
    monkeypatch.setattr(
        dataframe_class, "mapInArrow", fail_first_attempts(dataframe_class.mapInArrow)
    )

    assert expected
    assert collect_sorted_rows(query(spark, corpus_dir)) == expected
