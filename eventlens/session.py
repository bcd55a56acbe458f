"""Spark session configuration and shared storage for intermediate data."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventlens.paths import SharedPath

_TEMPORARY_CHECKPOINTS: ContextVar[list[SharedPath]] = ContextVar(
    "temporary_checkpoints"
)


def session_builder(name: str = "eventlens") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the cluster supplies the master and resource sizing.

    The settings reduce plan construction overhead and keep generated code cached across micro-batches.
    They do not affect results, so any other session also works.
    """
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Where that is unset, it is a folder on the session's default file system, which a cluster must share.
    """
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    fallback_dir = SharedPath(spark, f"/tmp/eventlens-{spark.sparkContext.sparkUser()}")
    if fallback_dir.is_on_local_disk() and not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return fallback_dir.uri()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


class Checkpoints:
    """Truncates lineage in iterative jobs by writing each result as Parquet in the shared directory.

    The data survives executor loss. Unlike an RDD checkpoint, it is also compressed, supports column pruning
    and gives the planner accurate size statistics. Each save deletes this instance's previous checkpoint.
    """

    def __init__(self):
        self._latest: SharedPath | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, "checkpoint")
        rows.write.parquet(path)
        if self._latest is not None:
            self._latest.remove()
        self._latest = SharedPath(spark, path)
        _TEMPORARY_CHECKPOINTS.get([]).append(self._latest)
        return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory so downstream steps can reuse them without recomputation."""
    return Checkpoints().save(rows)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created in this context on exit. Results must be written out before then."""
    checkpoint_paths: list[SharedPath] = []
    token = _TEMPORARY_CHECKPOINTS.set(checkpoint_paths)
    try:
        yield
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        for path in checkpoint_paths:
            path.remove()


class ScratchTables:
    """Context manager for intermediate tables in the shared directory.

    A materialized table no longer needs its upstream shuffle files, so they are cleaned up right after the write.
    On exit, tables written with ``save`` are deleted; those written with ``keep`` are retained for the caller.
    """

    _RELEASE_SHUFFLES = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }

    def __init__(self):
        self._temporary: list[SharedPath] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for path in self._temporary:
            path.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        path = scratch_path(rows.sparkSession, "scratch")
        self._temporary.append(SharedPath(rows.sparkSession, path))
        return self._write(rows, path)

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._write(rows, scratch_path(rows.sparkSession, "checkpoint"))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        with default_settings(rows.sparkSession, self._RELEASE_SHUFFLES):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
