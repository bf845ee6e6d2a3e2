"""Test helpers for building logs, collecting results as tuples and injecting commit failures."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtables.sources.files import Location

BASE_TIME = datetime(2024, 3, 4)
RECORD_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "ts": pa.timestamp("us", "UTC"),
        "rec_key": pa.string(),
        "rec_value": pa.string(),
    }
)


def at(**offset: float) -> datetime:
    """Return a naive UTC timestamp offset from `BASE_TIME`, the start of the sample data."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def make_record_table(records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `(seq, key, value)` or `(seq, key, value, sent_at)` tuples."""
    rows = (
        (seq, sent_at[0] if sent_at else BASE_TIME, key, value)
        for seq, key, value, *sent_at in records
    )
    return make_arrow_table(rows, RECORD_SCHEMA)


def log(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_record_table(records))


def append_log_file(log_dir: Path, records: Iterable[tuple] | pa.Table) -> str:
    """Atomically add a Parquet file of records to `log_dir` and return the directory path."""
    log_dir.mkdir(parents=True, exist_ok=True)
    table = records if isinstance(records, pa.Table) else make_record_table(records)
    staging_path = log_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(table, staging_path)
    staging_path.rename(log_dir / staging_path.name[1:])
    return str(log_dir)


def folder_paths(parent: Path, *names: str) -> list[str]:
    return [str(parent / name) for name in names]


def make_transaction(amount: object, time: str = "2024-03-04T10:00:00Z") -> str:
    return f'{{"name":"TESTER","amount":{amount},"time":"{time}"}}'


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert Counter(collect_sorted_rows(result)) == Counter(
        collect_sorted_rows(expected)
    )


@contextmanager
def crash_on_commit(place: str = "", *, after: bool) -> Iterator[None]:
    """Inject a failure just before or after the first commit to a path containing `place`.

    Asserts that the wrapped block raises the injected error.
    """
    original_add_file = Location.add_file

    def failing_add_file(location: Location, name: str, text: str) -> None:
        if after or place not in location.path:
            original_add_file(location, name, text)
        if place in location.path:
            raise OSError("crash made for the test")

    with (
        mock.patch.object(Location, "add_file", failing_add_file),
        pytest.raises(Exception, match="crash made for the test"),
    ):
        yield


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
