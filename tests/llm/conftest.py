"""Shared sample corpus fixture for end-to-end query tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            (-1 - n, text, None, None, None)
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [(-1 - n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)],
        "benchmark": [(-1, None), (-2, "..."), (-3, "NUL bytes")],
        "labels": [(-1, None, None), (-2, 0, 0)],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        combined = pa.concat_tables([table, make_arrow_table(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)
