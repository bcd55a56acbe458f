"""Key-value stores that expose per-window bitmaps and their set-bit counts to other services.

Each bitmap is keyed by its window end in epoch milliseconds, and the ``countTable`` hash maps those keys to
the counts. Bits are never cleared, and counts are always recomputed from the stored bitmap. Writes are
therefore idempotent, and every run resumes from the stored state.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, explode, expr, lit, sequence

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import to_epoch
from eventlens.paths import SharedPath
from eventlens.sinks.keyvalue import redis_at
from eventlens.sinks.upserts import UpsertTable

COUNT_TABLE = "countTable"

_ENTRY = "store_key STRING, field STRING, value BIGINT"
_BITS_PER_CALL = 1000
_BYTES_PER_CALL = 1 << 16


class ParquetBitmapStore:
    """Single-writer bitmap store backed by two keyed Parquet tables. Bitmaps are stored as 64-bit words."""

    def __init__(self, path: SharedPath):
        words_schema = "window_end TIMESTAMP_NTZ, word BIGINT, bits BIGINT"
        self._words = UpsertTable(
            path / "bitmaps", words_schema, ["word"], "window_end"
        )
        self._counts = UpsertTable(
            path / COUNT_TABLE,
            "window_end TIMESTAMP_NTZ, value BIGINT",
            [],
            "window_end",
        )

    def set_bits(self, positions_df: DataFrame, window_ends: TimeRanges) -> None:
        """Set the ``(window_end, position)`` bits, which must fall in ``window_ends``, and recount those windows."""
        words_df = positions_df.groupBy(
            "window_end", expr("position div 64 AS word")
        ).agg(expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
        self._words.merge(
            words_df,
            _next_upsert_id(self._words),
            window_ends,
            bit_or("bits").alias("bits"),
        )
        counts_df = (
            self._words.read(times=window_ends)
            .groupBy("window_end")
            .agg(F.sum(bit_count("bits")))
        )
        self._counts.write(
            counts_df.toDF("window_end", "value"), _next_upsert_id(self._counts)
        )

    def entries(self) -> DataFrame:
        """Return ``(store_key, field, value)`` rows: one with value 1 per set bit, plus the count table entries."""
        exploded_df = self._words.read().withColumn(
            "bit", explode(sequence(lit(0), lit(63)))
        )
        bits_df = exploded_df.filter("getbit(bits, bit) = 1").select(
            _key(), expr("string(word * 64 + bit)"), expr("1L")
        )
        return bits_df.union(
            self._counts.read().select(lit(COUNT_TABLE), _key(), "value")
        ).toDF("store_key", "field", "value")


@dataclass(frozen=True)
class RedisBitmapStore:
    """Redis-backed store with the ``ParquetBitmapStore`` interface. Each task opens its own client via ``connect``."""

    spark: SparkSession
    connect: Callable[[], Any]

    def set_bits(self, positions_df: DataFrame, window_ends: TimeRanges) -> None:
        connect = self.connect

        def write_bits(rows: Iterator[Row]) -> None:
            with closing(connect()) as client:
                while chunk := list(islice(rows, _BITS_PER_CALL)):
                    pipeline = client.pipeline(transaction=False)
                    for key, position in chunk:
                        pipeline.setbit(key, position, 1)
                    pipeline.execute()

        def update_counts(keys: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for [key] in keys:
                    client.hset(COUNT_TABLE, mapping={key: client.bitcount(key)})

        positions_df.select(_key(), "position").distinct().foreachPartition(write_bits)
        positions_df.select(_key()).distinct().foreachPartition(update_counts)

    def entries(self) -> DataFrame:
        connect = self.connect

        def scan_counts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for key, count in dict(client.hscan_iter(COUNT_TABLE)).items():
                    yield pa.record_batch(
                        {
                            "store_key": [COUNT_TABLE],
                            "field": [key.decode()],
                            "value": [int(count)],
                        }
                    )

        def append_bit_entries(
            count_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in count_batches:
                    yield batch
                    for key in batch["field"].to_pylist():
                        for offset in range(0, client.strlen(key), _BYTES_PER_CALL):
                            chunk = np.frombuffer(
                                client.getrange(
                                    key, offset, offset + _BYTES_PER_CALL - 1
                                ),
                                np.uint8,
                            )
                            fields = pa.array(
                                np.flatnonzero(np.unpackbits(chunk)) + 8 * offset
                            ).cast(pa.string())
                            columns = [
                                pa.repeat(key, len(fields)),
                                fields,
                                pa.repeat(1, len(fields)),
                            ]
                            yield pa.record_batch(columns, names=batch.schema.names)

        counts_df = self.spark.range(1, numPartitions=1).mapInArrow(scan_counts, _ENTRY)
        return counts_df.repartition(
            self.spark.sparkContext.defaultParallelism
        ).mapInArrow(append_bit_entries, _ENTRY)


def open_bitmap_store(
    spark: SparkSession, address: str
) -> ParquetBitmapStore | RedisBitmapStore:
    """Open a Redis store if ``address`` is a ``redis://`` or ``rediss://`` URL, else a Parquet store at that path."""
    if address.startswith(("redis://", "rediss://")):
        return RedisBitmapStore(spark, redis_at(address))
    return ParquetBitmapStore(SharedPath(spark, address))


def _key() -> Column:
    return to_epoch(col("window_end"), "1 millisecond").cast("string")


def _next_upsert_id(table: UpsertTable) -> int:
    """Derive the next upsert ID from the table, since micro-batch IDs restart at 0 on each new run."""
    return max(table.batch_ids(), default=-1) + 1
