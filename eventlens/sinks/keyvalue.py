"""Key-value sink that stores the latest result values for dashboard lookups."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from importlib import import_module
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from eventlens.sinks.upserts import DELETED


@dataclass(frozen=True)
class KeyValueHash:
    """A hash called ``name`` that maps the ``field`` column to the ``value`` column, both cast to strings.

    ``connect`` is called on the executors and must return a client with ``hset(name, mapping=...)``,
    ``hdel(name, *fields)`` and ``close()``. See ``redis_at`` for an example.
    """

    connect: Callable[[], Any]
    name: str
    field: str
    value: str
    fields_per_call: int = 1000

    def write(self, df: DataFrame) -> None:
        """Upsert the hash fields in ``df`` and delete those flagged as ``deleted``.

        Each field must appear at most once. The write is idempotent.
        """
        connect = self.connect
        name = self.name
        fields_per_call = self.fields_per_call

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as client:
                while chunk := list(islice(partition, fields_per_call)):
                    if deleted_fields := [
                        field for field, _, is_deleted in chunk if is_deleted
                    ]:
                        client.hdel(name, *deleted_fields)
                    if upserts := {
                        field: value
                        for field, value, is_deleted in chunk
                        if not is_deleted
                    }:
                        client.hset(name, mapping=upserts)

        kv_cols = (col(self.field).cast("string"), col(self.value).cast("string"))
        df.select(
            *kv_cols, col(DELETED) if DELETED in df.columns else lit(False)
        ).foreachPartition(write_partition)


def redis_at(url: str) -> Callable[[], Any]:
    """Return a Redis client factory for ``url``. The ``redis`` package must be installed on the executors."""
    return lambda: import_module("redis").Redis.from_url(url)
