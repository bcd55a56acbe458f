"""Helpers for replaying a data directory's stored feeds through a streaming job."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from eventlens.session import scratch_path
from eventlens.sources.lines import ParquetFiles
from eventlens.sources.tables import table_path
from eventlens.streaming.job import Job


def get_table_source(data_dir: str, table: str) -> ParquetFiles:
    """Return a Parquet streaming source for a table in ``data_dir``."""
    return ParquetFiles(table_path(data_dir, table))


def replay(
    build_job: Callable[..., Job],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    **job_kwargs
) -> Job:
    """Build a job that reads ``tables`` and writes to a new output directory, then run it to completion."""
    sources = [get_table_source(data_dir, table) for table in tables]
    return build_job(
        spark, *sources, scratch_path(spark, build_job.__name__), **job_kwargs
    ).finish()
