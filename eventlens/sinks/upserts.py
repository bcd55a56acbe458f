"""Upsert tables on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import to_epoch
from eventlens.operators.skew import skew_aware_join
from eventlens.paths import SharedPath
from eventlens.sinks.folders import (
    BATCH,
    BatchFolder,
    list_numeric_suffixes,
    write_once,
)

DELETED = "deleted"

_EPOCH = datetime(1970, 1, 1)
_HOUR = timedelta(hours=1)

# Maps each snapshot ID (the last batch ID compacted into it) to its hour partitions.
_Snapshots = dict[int, list[int]]


@dataclass(frozen=True)
class ChangeSet:
    """Rows to insert into and delete from a table."""

    added: DataFrame
    removed: DataFrame | None = None

    @classmethod
    def from_marked(cls, df: DataFrame) -> Self:
        return cls(
            df.filter(~col(DELETED)).drop(DELETED), df.filter(DELETED).drop(DELETED)
        )

    def marked(self) -> DataFrame:
        """Union the added and removed rows, distinguished by a ``deleted`` flag."""
        df = self.added.withColumn(DELETED, lit(False))
        return (
            df
            if self.removed is None
            else df.unionByName(self.removed.withColumn(DELETED, lit(True)))
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return type(self)(
            transform(self.added),
            None if self.removed is None else transform(self.removed),
        )


def diff_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two duplicate-free tables, flagging rows from ``old_df`` as ``deleted``."""
    grouped = ChangeSet(new_df, old_df).marked().groupBy(*new_df.columns)
    return (
        grouped.agg(F.max(DELETED).alias(DELETED), count("*").alias("_sides"))
        .filter("_sides = 1")
        .drop("_sides")
    )


class UpsertTable:
    """A merge-on-read table holding the latest row per ``time`` and ``keys``; ``keys=None`` disables deduplication.

    Each upsert appends its rows to a change log. Every ``snapshot_every`` upserts are compacted into a snapshot
    of only the changed hour partitions, derived from the SQL expression ``time``. A time-range read therefore
    scans only uncompacted upserts and matching partitions, regardless of the table's age. If ``schema`` is
    None, it is inferred from the first upsert.
    """

    snapshot_every = 30

    def __init__(
        self,
        path: SharedPath,
        schema: StructType | str | None,
        keys: Sequence[str] | None,
        time: str,
    ):
        self.path = path
        self.keys = keys
        self.time = time
        self._description = path / "table.json"
        if schema is None and self._description.exists():
            schema = StructType.fromJson(
                json.loads(self._description.read_text())["schema"]
            )
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._upserts = BatchFolder(path / "changes", self._stored_schema())
        self._snapshots: _Snapshots | None = None
        self._own_snapshots: set[int] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table for reading, using its stored metadata."""
        path = SharedPath(spark, location)
        metadata = json.loads((path / "table.json").read_text())
        return cls(path, None, metadata["keys"], metadata["time"])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` and delete rows flagged as ``deleted``. An insert overrides a same-batch delete of its key."""
        if self._snapshots is None:
            self._start_writing(df)
        if len(self._recent(self._snapshots, batch_id)) >= self.snapshot_every:
            self.compact(batch_id)
        self._upserts.write(
            df if DELETED in df.columns else ChangeSet(df).marked(), batch_id
        )

    def merge(
        self, df: DataFrame, batch_id: int, times: TimeRanges, *aggregates: Column
    ) -> DataFrame:
        """Combine ``df`` with matching stored rows using ``aggregates``, then upsert and return the result.

        All rows in ``df`` must fall within ``times``.
        """
        if self.batch_ids(batch_id):
            merge_keys = [self.time, *self.keys]
            existing_df = self.read(batch_id, times, like=df.select(*merge_keys))
            df = df.unionByName(existing_df).groupBy(*merge_keys).agg(*aggregates)
        self.write(df, batch_id)
        return self.upserted([batch_id]).drop(DELETED)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the batch IDs in the change log, in ascending order."""
        return self._upserts.batch_ids(before)

    def read(
        self,
        before: int | None = None,
        times: TimeRanges | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, optionally excluding batch ``before``, which must be the latest upsert.

        ``times`` filters by time range. ``like`` holds a subset of the key columns and restricts the result
        to rows with matching values.
        """
        snapshots = (
            self._list_snapshots() if self._snapshots is None else self._snapshots
        )
        partitions, uncompacted_ids = _get_latest_snapshots(snapshots), self._recent(
            snapshots, before
        )
        if times is not None:
            partitions = {
                hour: partitions[hour]
                for hour in partitions
                if times.overlap(_start(hour), _start(hour + 1))
            }
        df = self._versions(partitions, uncompacted_ids)
        if times is not None:
            df = df.filter(times.contain(self.time))
        if like is not None:
            df = self._matching(df, like)
        if len(uncompacted_ids) + bool(partitions) > 1:
            df = self._latest(df)
        return df.filter(~col(DELETED)).select(*self.schema.names)

    def upserted(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the raw change log rows for the given batches, including the ``deleted`` flag."""
        return self._upserts.changes(batch_ids)

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the net changes across consecutive batches: the latest row per key, with its ``deleted`` flag."""
        return self._latest(self._upserts.read_batches(batch_ids)).drop(BATCH)

    def compact(self, before: int) -> None:
        """Compact recent upserts into new versions of the hour partitions they changed. Only the writer may call this.

        Tombstones are retained so that a fully deleted partition is also superseded. Partition versions written
        by this run and superseded by the previous snapshot are deleted.
        """
        partitions = _get_latest_snapshots(self._snapshots)
        uncompacted_ids = self._recent(self._snapshots, before)
        for batch_id in self._own_snapshots:
            for hour in [
                hour
                for hour in self._snapshots[batch_id]
                if partitions[hour] != batch_id
            ]:
                (self._snapshot(batch_id) / f"hour={hour}").remove()
                self._snapshots[batch_id].remove(hour)

        hour_col = to_epoch(expr(self.time).cast("timestamp_ntz"), _HOUR)
        changed_hours = [
            hour
            for [hour] in self.upserted(uncompacted_ids)
            .select(hour_col)
            .distinct()
            .collect()
        ]
        df = self._latest(
            self._versions(
                {h: partitions[h] for h in changed_hours if h in partitions},
                uncompacted_ids,
            )
        )
        df = df.drop(BATCH).withColumn("hour", hour_col).hint("rebalance", "hour")
        if write_once(
            df.sortWithinPartitions("hour", expr(self.time)),
            self._snapshot(uncompacted_ids[-1]),
            ["hour"],
        ):
            self._own_snapshots.add(uncompacted_ids[-1])
        self._snapshots[uncompacted_ids[-1]] = changed_hours

    def _stored_schema(self) -> StructType:
        return StructType([*(self.schema or []), StructField(DELETED, BooleanType())])

    def _start_writing(self, df: DataFrame) -> None:
        """Initialize table metadata and list snapshots once; the single writer then tracks them in memory."""
        self.schema = self.schema or df.drop(DELETED).schema
        self._upserts.schema = self._stored_schema()
        if not self._description.exists():
            metadata = {
                "keys": self.keys and list(self.keys),
                "time": self.time,
                "schema": self.schema.jsonValue(),
            }
            self._description.create_text(json.dumps(metadata))
        self._snapshots = self._list_snapshots()

    def _list_snapshots(self) -> _Snapshots:
        batch_ids = list_numeric_suffixes(self.path / "snapshots", f"{BATCH}=")
        return {
            batch_id: list_numeric_suffixes(self._snapshot(batch_id), "hour=")
            for batch_id in batch_ids
        }

    def _snapshot(self, batch_id: int) -> SharedPath:
        return self.path / "snapshots" / f"{BATCH}={batch_id}"

    def _recent(self, snapshots: _Snapshots, before: int | None) -> list[int]:
        """Return the IDs of batches not yet compacted into a snapshot."""
        last_compacted_id = max(snapshots, default=-1)
        return [
            batch_id
            for batch_id in self.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _versions(
        self, partitions: dict[int, int], batch_ids: Sequence[int]
    ) -> DataFrame:
        changes_df = self._upserts.read_batches(batch_ids)
        if not partitions:
            return changes_df
        partition_paths = [
            str(self._snapshot(batch_id) / f"hour={hour}")
            for hour, batch_id in partitions.items()
        ]
        snapshot_df = self.path.spark.read.schema(self._stored_schema()).parquet(
            *partition_paths
        )
        return changes_df.unionByName(
            snapshot_df.filter(~col(DELETED)).withColumn(BATCH, lit(-1))
        )

    def _matching(self, df: DataFrame, like: DataFrame) -> DataFrame:
        """Filter ``df`` to rows matching ``like``, using a struct join key for null-safe equality.

        The join is salted when a join key can have an unbounded number of rows per timestamp.
        """
        keys_df = like.select(struct(*like.columns).alias("_like")).distinct()
        df = df.withColumn("_like", struct(*like.columns))
        if self.keys is not None and set(self.keys) <= set(like.columns):
            return df.join(keys_df, "_like", "left_semi")
        return skew_aware_join(
            df.withColumn("_lot", F.hash(*self.schema.names)),
            keys_df,
            ["_like"],
            "_lot",
            "inner",
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        if self.keys is None:
            return versions_df
        dedup_window = Window.partitionBy(expr(self.time), *self.keys).orderBy(
            desc(BATCH), DELETED
        )
        return (
            versions_df.withColumn("_age", row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_age")
        )


class WorkingTable(UpsertTable):
    """An upsert table private to one job. Change log batches written by this run are deleted once compacted."""

    def compact(self, before: int) -> None:
        self._upserts.discard_own(before=max(self._snapshots, default=0))
        super().compact(before)


def _get_latest_snapshots(snapshots: _Snapshots) -> dict[int, int]:
    """Map each hour partition to the ID of the latest snapshot that contains it."""
    return {
        hour: batch_id
        for batch_id, hours in sorted(snapshots.items())
        for hour in hours
    }


def _start(hour: int) -> datetime:
    return _EPOCH + hour * _HOUR
