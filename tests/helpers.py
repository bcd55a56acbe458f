"""Helpers for building test input and comparing results."""

import math
import os
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.sources.lines import ParquetFiles
from eventlens.sources.tables import LINE_SCHEMA, SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1)
MIDNIGHT = datetime(2025, 3, 10)
MONTH_LATER = datetime(2025, 4, 10)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def epoch(seconds: int) -> int:
    """Return ``at(seconds)`` as Unix epoch seconds."""
    return int((at(seconds) - EPOCH).total_seconds())


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], schema=pa_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a stored table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, ddl), ddl)


class Inbox:
    """A streaming source directory that a test populates one Parquet file at a time."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.source = ParquetFiles(str(folder))
        self._opened = time.time()
        self._files = 0
        self._lines = 0

    def deliver(self, *lines: str | None, received_at: datetime = MONTH_LATER) -> None:
        """Write raw lines to a new file. Sequence numbers start at 1 and continue across calls."""
        rows = [
            (seq, received_at, line) for seq, line in enumerate(lines, self._lines + 1)
        ]
        self._lines += len(lines)
        self.deliver_table(arrow_table(rows, LINE_SCHEMA))

    def deliver_table(self, table: pa.Table) -> None:
        self._files += 1
        staging_path = self.folder / ".draft"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (self._opened + self._files,) * 2)
        staging_path.rename(self.folder / f"{self._files}.parquet")


def delete_last_commits(output_dir: Path) -> None:
    """Simulate a crash after each query writes its last micro-batch but before it commits to the checkpoint."""
    for commits_dir in output_dir.glob("internal/checkpoints/*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()),
            default=None,
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a canonical order, with nulls first and floats used only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows(
    result: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual_rows = rows_of(result)
    expected_rows = (
        rows_of(expected) if isinstance(expected, DataFrame) else in_order(expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_is_close, got, want))
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-12)
    return got == want


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_RECORDING = "spark.eventlens.tests.recording"
_RECORDED: dict[str, list[str]] = {}


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame the session writes in the block, including in ``foreachBatch``."""
    recording_id = uuid.uuid4().hex
    with settings(spark, {_RECORDING: recording_id}):
        yield _RECORDED.setdefault(recording_id, [])


def recording_writer(rows: DataFrame) -> DataFrameWriter:
    """Replace ``DataFrame.write`` to capture plans. A streaming query's session inherits the recording ID config."""
    if recording_id := rows.sparkSession.conf.get(_RECORDING, None):
        _RECORDED[recording_id].append(physical_plan(rows))
    return DataFrameWriter(rows)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_rows(actual, rows_of(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
