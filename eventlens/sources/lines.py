"""Sources of raw lines: Parquet tables, text files, sockets and Kafka topics.

Jobs consume sequenced lines, ``(seq, received_at, line)``, because several results depend on arrival
order. A Parquet table already has that schema. The other sources return ``received_at``, ``line``
and any extra columns needed to sort their partitions' lines by arrival, from which
``assign_sequence_numbers`` derives ``seq``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from eventlens.functions.time import from_instant
from eventlens.operators.timeline import Timeline
from eventlens.paths import ANY_FILE_AGE, SharedPath
from eventlens.sources.tables import LINE_SCHEMA


@dataclass(frozen=True)
class Files:
    """A single file or a watched directory. Files are read regardless of their age.

    The rate limits spread a backlog over several micro-batches without dropping data. Only one may be set.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    @property
    def is_paced(self) -> bool:
        return (self.files_per_batch, self.bytes_per_batch) != (None, None)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        limit_options = {
            name: limit for name, limit in limits.items() if limit is not None
        }
        return spark.readStream.options(maxFileAge=ANY_FILE_AGE, **limit_options)


class ParquetFiles(Files):
    """Parquet files, delivered in the arrival order of their rows."""

    def stream(self, spark: SparkSession, schema: str = LINE_SCHEMA) -> DataFrame:
        return (
            self._reader(spark)
            .schema(schema)
            .parquet(_to_stream_path(spark, self.path))
        )


class TextFiles(Files):
    """Text files with no header, ordered oldest first. ``received_at`` is the time a line is read."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._arrivals(
            self._reader(spark).text(_to_stream_path(spark, self.path))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines as a batch DataFrame with sequence numbers."""
        return assign_sequence_numbers(self._arrivals(spark.read.text(self.path))).drop(
            "delivery"
        )

    @staticmethod
    def _arrivals(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            from_instant(current_timestamp()).alias("received_at"),
            "_metadata.file_modification_time",
            col("_metadata.file_path").alias("delivery"),
            "_metadata.file_block_start",
            col("value").alias("line"),
        )


@dataclass(frozen=True)
class Socket:
    """Lines from a TCP server. A socket is not replayable, so in-flight lines are lost on failure."""

    host: str
    port: int

    def options(self) -> dict[str, str]:
        """Return the reader options. A single partition preserves the connection's line order."""
        return {
            "host": self.host,
            "port": str(self.port),
            "includeTimestamp": "true",
            "numPartitions": "1",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.arrivals(
            spark.readStream.format("socket").options(**self.options()).load()
        )

    @staticmethod
    def arrivals(raw_df: DataFrame) -> DataFrame:
        """Convert rows with Spark's socket source schema to lines."""
        return raw_df.select(
            from_instant(col("timestamp")).alias("received_at"),
            col("value").alias("line"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """String records from a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``offsets`` only applies to a job's first run; later runs resume from the checkpoint.
    """

    connector: ClassVar[str] = "kafka"

    servers: str
    topic: str
    offsets: str = "latest"
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def consumer_options(self) -> dict[str, str]:
        required = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.offsets,
        }
        return {**required, **self.extra_options}

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.arrivals(
            spark.readStream.format(self.connector)
            .options(**self.consumer_options())
            .load()
        )

    @staticmethod
    def arrivals(raw_df: DataFrame) -> DataFrame:
        """Convert rows with Spark's Kafka source schema to lines. Record keys are ignored.

        A record's timestamp is set by its producer, so ``received_at`` uses the ingestion time instead.
        """
        received_at = from_instant(current_timestamp()).alias("received_at")
        line = col("value").cast("string").alias("line")
        return raw_df.select(received_at, "timestamp", "partition", "offset", line)


LineSource = ParquetFiles | TextFiles | Socket | KafkaTopic


def open_source(address: str) -> LineSource:
    """Create the line source for an address.

    ``kafka://host:9092/topic?option=value`` is a topic, ``socket://host:7777`` a socket, ``text:PATH``
    text files, and any other path Parquet files.
    """
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            url.netloc, url.path.strip("/"), extra_options=dict(parse_qsl(url.query))
        )
    if url.scheme == "socket":
        if url.hostname is None or url.port is None:
            raise ValueError(f"expected socket://host:port, got {address!r}")
        return Socket(url.hostname, url.port)
    if url.scheme == "text":
        return TextFiles(address.removeprefix("text:"))
    return ParquetFiles(address)


def assign_sequence_numbers(lines: DataFrame, after: int = 0) -> DataFrame:
    """Number a table or micro-batch of lines from ``after + 1``, returning ``(seq, received_at, line, delivery)``.

    ``delivery`` is the line's source file, if any. Kafka partitions are interleaved by record timestamp,
    but a producer's clock may move backwards, so offsets determine the order within a partition.
    """
    if "offset" in lines.columns:
        lines = (
            Timeline.of(lines, ["partition"], ["offset"])
            .running(timestamp=(F.max, col("timestamp")))
            .rows
        )
    else:
        lines = lines.withColumn("_place", monotonically_increasing_id())
    order_cols = [
        column for column in lines.columns if column not in ("received_at", "line")
    ]
    numbered = Timeline.of(lines, [], order_cols).numbered("seq").rows
    source_file = (
        col("delivery") if "delivery" in order_cols else lit(None).cast("string")
    )
    return numbered.select(
        (col("seq") + after).alias("seq"),
        "received_at",
        "line",
        source_file.alias("delivery"),
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, as file streams need a directory or glob."""
    if not SharedPath(spark, path).is_file():
        return str(path)
    directory, slash, filename = re.sub(
        r"[\\*?\[\]{},]", r"\\\g<0>", str(path)
    ).rpartition("/")
    return f"{directory}{slash}{{{filename}}}"
