"""Exactly-once Parquet output for ``foreachBatch``, which only guarantees at-least-once execution.

Each micro-batch is written to a hidden staging directory and then renamed to ``batch=<id>``, so the commit
is atomic. If a batch is replayed after a failure, its existing output is left unchanged.
Like a streaming checkpoint, this requires a file system with atomic renames and a single writer.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.paths import ANY_FILE_AGE, SharedPath
from eventlens.session import create_empty_df

BATCH = "batch"


def store(
    df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a batch DataFrame as Parquet and read it back. ``output_path`` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(str(output_path))
    return df.sparkSession.read.schema(df.schema).parquet(str(output_path))


def write_once(
    df: DataFrame, target_path: SharedPath, partition_by: Sequence[str] = ()
) -> bool:
    """Atomically write ``df`` to ``target_path`` unless it exists, and return whether the write was committed.

    ``df`` is evaluated either way, because evaluation is what commits a replayed micro-batch's state.
    """
    staging_path = target_path.draft()
    try:
        df.write.partitionBy(*partition_by).parquet(str(staging_path))
        if target_path.exists():
            return False
        staging_path.rename(target_path)
        return True
    finally:
        staging_path.remove()


def materialize_once(
    df: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` if the path does not exist, then return the stored data."""
    if not path.exists():
        write_once(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def list_numeric_suffixes(directory: SharedPath, prefix: str) -> list[int]:
    """Return the numeric suffixes of directory entries that start with ``prefix``, in ascending order."""
    return sorted(
        int(name.removeprefix(prefix))
        for name in directory.child_names()
        if name.startswith(prefix)
    )


class BatchMetadataLog:
    """A log with one write-once text entry per micro-batch. Each run retains only the last two entries it wrote."""

    def __init__(self, path: SharedPath):
        self._path = path
        self._written_here: list[int] = []

    def write(self, text: str, batch_id: int) -> None:
        if not self._note(batch_id).exists():
            self._note(batch_id).create_text(text)
            self._written_here.append(batch_id)
            if len(self._written_here) > 2:
                self._note(self._written_here.pop(0)).remove()

    def read(self, batch_id: int) -> str:
        return self._note(batch_id).read_text()

    def last_id(self) -> int:
        """Return the latest logged batch ID, or -1 if the log is empty."""
        return max(
            self._written_here or list_numeric_suffixes(self._path, f"{BATCH}="),
            default=-1,
        )

    def _note(self, batch_id: int) -> SharedPath:
        return self._path / f"{BATCH}={batch_id}"


class BatchFolder:
    """A dataset with one atomically written partition per micro-batch, readable by any Parquet reader.

    The writer lists the directory once and then tracks batch IDs in memory, so per-batch listing cost does not grow.
    """

    def __init__(self, path: SharedPath, schema: StructType | str):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written_here: set[int] = set()
        self._tracked: list[int] | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._tracked = self.batch_ids()
        if write_once(df.select(*self.schema.names), self.path / f"{BATCH}={batch_id}"):
            self._written_here.add(batch_id)
            self._tracked.append(batch_id)

    def discard_own(self, before: int) -> None:
        """Delete batches written by this instance with IDs below ``before``. Batches from other runs are retained."""
        for batch_id in [
            batch_id for batch_id in self._written_here if batch_id < before
        ]:
            (self.path / f"{BATCH}={batch_id}").remove()
            self._written_here.remove(batch_id)
            self._tracked.remove(batch_id)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        ids = (
            list_numeric_suffixes(self.path, f"{BATCH}=")
            if self._tracked is None
            else self._tracked
        )
        return ids[: None if before is None else bisect_left(ids, before)]

    def read(self) -> DataFrame:
        return self.changes(self.batch_ids())

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the rows appended by the given batches."""
        return self.read_batches(batch_ids).drop(BATCH)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        spark = self.path.spark
        if not batch_ids:
            return create_empty_df(spark, schema)
        batch_paths = [f"{self.path}/{BATCH}={batch_id}" for batch_id in batch_ids]
        return (
            spark.read.schema(schema)
            .option("basePath", str(self.path))
            .parquet(*batch_paths)
        )

    def stream(self) -> DataFrame:
        """Read the directory as a streaming source for a downstream query."""
        reader = self.path.spark.readStream.option("maxFileAge", ANY_FILE_AGE)
        return reader.schema(self.schema).parquet(f"{self.path}/{BATCH}=*")


class BatchStateStore(BatchFolder):
    """State persisted between micro-batches. Each write supersedes all earlier versions."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the new state and delete this run's older versions, except the one needed for replay."""
        super().write(df, batch_id)
        for previous_id in self.batch_ids(before=batch_id)[-1:]:
            self.discard_own(before=previous_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state, or the state as of the start of batch ``before``."""
        return self.changes(self.batch_ids(before)[-1:])
