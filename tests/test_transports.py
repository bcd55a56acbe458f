"""Tests for text file, socket and Kafka transports.

No ports are opened: the Kafka broker is faked with a file, and socket input with a static DataFrame.
"""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventlens.jobs import items, traffic
from eventlens.sources.lines import (
    KafkaTopic,
    ParquetFiles,
    Socket,
    TextFiles,
    assign_sequence_numbers,
    open_source,
)
from tests.helpers import assert_rows, at, epoch, create_df, settings


class FileBackedTopic(KafkaTopic):
    connector = "file_backed_broker"


def file_backed_broker() -> type[DataSource]:
    """Return a fake source and sink with the Kafka connector's options and schema, storing each topic in a file."""

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], options["subscribe"])
            self.from_latest = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return {
                "next": (
                    len(self.log.read_text().splitlines()) if self.from_latest else 0
                )
            }

        def read(self, start):
            end = {"next": len(self.log.read_text().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = [
                json.loads(record)["value"].encode()
                for record in self.log.read_text().splitlines()
            ]
            sent_at = datetime(2025, 3, 10, tzinfo=UTC)
            return iter(
                [
                    (None, values[offset], 0, offset, sent_at)
                    for offset in range(start["next"], end["next"])
                ]
            )

    class Producer(DataSourceWriter):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, rows):
            with self.log.open("a") as log:
                log.write("".join(f"{json.dumps(row.asDict())}\n" for row in rows))
            return WriterCommitMessage()

    class Broker(DataSource):
        @classmethod
        def name(cls):
            return "file_backed_broker"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            return Consumer(self.options)

        def writer(self, schema, overwrite):
            return Producer(self.options)

    return Broker


def views(spark, *item_ids):
    return create_df(
        spark,
        [(seq, 1, item, 1, "pv", at(0)) for seq, item in enumerate(item_ids)],
        "behavior_events",
    )


@pytest.mark.parametrize(
    ("address", "source"),
    [
        (
            "kafka://one:9092,two:9092/views?startingOffsets=earliest",
            KafkaTopic(
                "one:9092,two:9092",
                "views",
                extra_options={"startingOffsets": "earliest"},
            ),
        ),
        ("socket://localhost:7777", Socket("localhost", 7777)),
        ("text:hdfs://cluster/feeds", TextFiles("hdfs://cluster/feeds")),
        ("hdfs://cluster/feeds", ParquetFiles("hdfs://cluster/feeds")),
    ],
)
def test_open_source_resolves_transport_from_address(address, source):
    assert open_source(address) == source


def test_text_lines_are_numbered_in_file_order_across_splits(
    spark, whole_or_split_keys, tmp_path
):
    for age, (name, numbers) in enumerate(
        {"a.txt": range(301, 401), "b.txt": range(1, 301)}.items()
    ):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
        os.utime(tmp_path / name, (1000 - age, 1000 - age))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = TextFiles(str(tmp_path)).read(spark)
        assert_rows(
            lines.select("seq", "line"),
            [(number, str(number)) for number in range(1, 401)],
        )


def test_events_in_file_with_zero_mtime_are_not_rejected_as_future_dated(
    spark, tmp_path
):
    (tmp_path / "views.csv").write_text(f"1,1,1,pv,{epoch(0)}\n")
    os.utime(tmp_path / "views.csv", (0, 0))
    job = traffic.page_views(
        spark,
        TextFiles(str(tmp_path / "views.csv")),
        str(tmp_path / "out"),
        max_lead="1 hour",
    )
    assert_rows(job.catch_up().result("page_views"), [(at(3600), 1)])


def test_socket_lines_preserve_arrival_order(spark):
    stream_df = Socket("localhost", 7777).stream(spark)
    received_df = spark.range(5, numPartitions=1).selectExpr(
        "string(9 - id) AS value", "TIMESTAMP'2025-03-10' AS timestamp"
    )
    assert (
        stream_df.isStreaming
        and stream_df.dtypes == Socket.arrivals(received_df).dtypes
    )
    sequenced_df = assign_sequence_numbers(Socket.arrivals(received_df), after=10)
    assert_rows(sequenced_df, [(11 + i, at(0), str(9 - i), None) for i in range(5)])


def test_kafka_partition_preserves_offset_order_with_out_of_order_timestamps(
    spark, whole_or_split_keys
):
    records = spark.range(60).selectExpr(
        "binary(string(id)) AS value",
        "int(id % 2) AS partition",
        "id AS offset",
        "timestamp(id % 7 * 9 + id) AS timestamp",
    )
    sequenced_rows = (
        assign_sequence_numbers(KafkaTopic.arrivals(records)).orderBy("seq").collect()
    )
    offsets = [int(row.line) for row in sequenced_rows]
    assert all(
        [offset for offset in offsets if offset % 2 == partition]
        == list(range(partition, 60, 2))
        for partition in (0, 1)
    )
    assert offsets[:4] == [0, 1, 2, 3] and sequenced_rows[0].received_at > at(0)


def test_merge_deduplicates_text_files_redelivered_under_different_names(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    line = f"1,5,1,pv,{epoch(9)}\n"
    feed_dir.mkdir()
    for files, expected in (
        ({"a": line * 2, "b": line * 2}, 3),
        ({"c": line * 2}, 3),
        ({"d": line * 3}, 6),
    ):
        for name, text in files.items():
            (feed_dir / name).write_text(text)
        job = items.merge_daily_views(
            spark, TextFiles(str(feed_dir)), str(tmp_path / "output"), views(spark, 5)
        ).catch_up()
        assert_rows(
            job.result("daily_views").select("item_id", "views"), [(5, expected)]
        )
