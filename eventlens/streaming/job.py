"""Streaming job that processes raw feeds and writes the results to one output folder."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import Duration, format_duration, from_instant
from eventlens.paths import SharedPath
from eventlens.session import (
    cached,
    default_settings,
    is_single_machine,
    create_empty_df,
    temporary_checkpoints,
)
from eventlens.sinks.folders import BatchFolder, BatchMetadataLog
from eventlens.sinks.upserts import UpsertTable, WorkingTable
from eventlens.sources.feeds import Feed
from eventlens.sources.lines import (
    Files,
    LineSource,
    ParquetFiles,
    assign_sequence_numbers,
)
from eventlens.sources.tables import LINE_SCHEMA
from eventlens.streaming.intake import (
    END_OF_TIME,
    LATE,
    FeedValidator,
    MicroBatch,
    ParsedFeeds,
    FeedProgress,
    is_late_by,
)

INTERNAL = "internal"
REJECTED = "rejected"

# The name of the streaming query that reads the job's feeds.
MAIN = "main"

# Processes one micro-batch. Must be idempotent.
Step = Callable[[MicroBatch], object]


class Job:
    """A streaming query that parses the job's feeds and passes each micro-batch to the job's steps.

    Steps use the batch operators and store their state in tables partitioned by event time, so a late line
    corrects the affected results at a cost that does not depend on how long the job has been running.
    State that is looked up by key rather than by time goes through a ``relay`` to Spark's state store.

    Checkpoints and working tables are stored in ``<output>/internal``. Rebuilding the same job on the same folder
    resumes it without losing or duplicating results. There are three run modes: ``follow`` a live feed,
    ``catch_up`` with the available input, or ``finish`` an input that has ended.

    By default every well-formed line is used. Lines that are ``lateness`` or more behind their feed's clock go
    to the ``late`` result instead, and those timestamped more than ``max_lead`` after their arrival to ``rejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lateness: Duration | None = None,
        max_lead: Duration | None = None,
    ):
        self.spark = spark
        self.lateness = lateness
        self.max_lead = max_lead
        self.output = SharedPath(spark, output)
        self.internal = self.output / INTERNAL
        self.results: dict[str, BatchFolder | UpsertTable] = {}
        self._gates: dict[str, FeedValidator] = {}
        self._streams: dict[str, DataFrame] = {}
        self._collected: dict[str, BatchFolder] = {}
        self._steps: list[tuple[Step, bool]] = []
        self._relayed: dict[str, DataStreamWriter] = {}
        self._forwarders: list[Callable[[], None]] = []
        self._progress = BatchMetadataLog(self.internal / "progress")
        self._end_mark = self.internal / "finished"
        self._paced = False

    # Inputs

    def read(
        self,
        source: LineSource,
        feed: Feed,
        *,
        strict: bool = False,
        in_order: bool = False,
        clocked: bool = False,
        time: str = "ts",
        is_late: Column | None = None,
        columns: Sequence[str] | None = None,
    ) -> Self:
        """Add a feed of lines. Malformed lines go to the ``rejected`` result, or fail the job if ``strict`` is set.

        With ``in_order``, a delivery that is out of ``seq`` order fails the job. ``clocked`` applies the same check
        and adds the feed's ``clock`` at arrival to each event. ``time`` names the column to use as ``ts``, and
        ``is_late`` overrides the job's lateness predicate. ``columns`` prunes events and late lines to the columns
        that the steps read besides ``seq`` and ``ts``; every field is still validated.
        """

        def parse(lines: DataFrame) -> DataFrame:
            return feed.parse(lines, strict).withColumn("ts", col(time))

        if not isinstance(source, ParquetFiles):
            sequenced_schema = f"{LINE_SCHEMA}, delivery STRING"
            self._collected[feed.name] = BatchFolder(
                self.internal / "collected" / feed.name, sequenced_schema
            )
        self.folder(REJECTED, "feed STRING, seq BIGINT, reason STRING, line STRING")
        unused = (
            []
            if columns is None
            else sorted({"received_at", *feed.columns} - {"ts", *columns})
        )
        validator = FeedValidator(
            feed.name,
            parse,
            self._late_test(is_late),
            self.max_lead,
            in_order,
            clocked,
            unused,
        )
        return self._add_input(
            validator, source, source.stream(self.spark), LINE_SCHEMA
        )

    def records(self, source: ParquetFiles, schema: str, time: Column) -> Self:
        """Add a feed of typed records. Records with a null event ``time`` go to the ``rejected`` result."""

        def parse(df: DataFrame) -> DataFrame:
            return df.withColumn("ts", time).withColumn(
                "reason", when(isnull("ts"), "bad_time")
            )

        self.folder(REJECTED, f"{schema}, reason STRING")
        validator = FeedValidator(
            "records", parse, self._late_test(None), self.max_lead
        )
        # Spark logs a micro-batch's timestamp with its offsets, so a replay sees the same value.
        stream = source.stream(self.spark, schema).withColumn(
            "received_at", from_instant(current_timestamp())
        )
        return self._add_input(validator, source, stream, stream.schema)

    # Steps and their tables

    def step(self, step: Step, on_clock: bool = False) -> Self:
        """Register ``step`` to run on each micro-batch that has events. Steps run in registration order.

        Set ``on_clock`` if the step waits for event time, so that it also runs, without events, when the input ends.
        """
        self._steps.append((step, on_clock))
        return self

    def folder(self, name: str, schema: StructType | str) -> BatchFolder:
        """Declare an append-only result."""
        folder = self.results[name] = BatchFolder(self.output / name, schema)
        return folder

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str], time: str
    ) -> UpsertTable:
        """Declare a result table that is maintained with upserts."""
        table = self.results[name] = UpsertTable(self.output / name, schema, keys, time)
        return table

    def memory(
        self,
        name: str,
        keys: Sequence[str] | None,
        time: str,
        schema: str | None = None,
    ) -> WorkingTable:
        """Return a working table that persists step state across micro-batches."""
        return WorkingTable(self.internal / name, schema, keys, time)

    def relay(
        self,
        name: str,
        schema: StructType | str,
        summarise: Callable[[MicroBatch], DataFrame],
        stages: Sequence[Callable[[DataFrame], DataFrame]],
        publish: Callable[[DataFrame, int], object],
        on_clock: bool = False,
    ) -> Self:
        """Stream each micro-batch's summary through the stateful ``stages`` and publish the last stage's updates.

        The summary can pre-aggregate skewed keys, which not all of Spark's stateful operators do themselves.
        A query in update mode can aggregate only once, so each stage runs as a separate query.
        """
        summaries = source = BatchFolder(self.internal / "relayed" / name, schema)
        for stage in stages[:-1]:
            updates = stage(source.stream())
            source = BatchFolder(
                self.internal / "relayed" / f"{name}_updates", updates.schema
            )
            self._relayed[name] = self._writer(name, updates, source.write)
            name = f"{name}_updates"
        self._relayed[name] = self._writer(name, stages[-1](source.stream()), publish)
        return self.step(
            lambda batch: summaries.write(summarise(batch), batch.id), on_clock
        )

    # Results

    def forward(
        self, name: str, destination: str, send: Callable[[DataFrame], object]
    ) -> Self:
        """Pass the new and changed rows of a result to ``send``, at least once, right after they are written.

        Rows from an upsert table include a ``deleted`` flag. Each ``destination`` resumes after its last sent
        batch, and a new destination is backfilled with everything written so far.
        """
        result = self.results[name]
        sent_log = BatchMetadataLog(
            self.internal / "forwarded" / f"{name}_to_{destination}"
        )

        def send_pending() -> None:
            last_sent_id = sent_log.last_id()
            if pending_ids := [
                batch_id for batch_id in result.batch_ids() if batch_id > last_sent_id
            ]:
                send(result.changes(pending_ids))
                sent_log.write("sent\n", pending_ids[-1])

        self._forwarders.append(send_pending)
        return self

    def result(self, *names: str) -> DataFrame:
        """Read the current contents of a result, or the union of several results with the same columns."""
        return reduce(
            DataFrame.unionByName, [self.results[name].read() for name in names]
        )

    # Running

    def catch_up(self) -> Self:
        """Process all available input, then stop. Results that wait for a later event time remain pending."""
        self._require_unfinished()
        return self._drain()

    def finish(self) -> Self:
        """Process all input and mark it complete, flushing all pending results.

        If any step waits for event time, the job accepts no further input. This method is idempotent.
        """
        if any(on_clock for _, on_clock in self._steps) and not self.is_finished():
            if self._paced:
                # Drain first, so lines still queued for later micro-batches don't trigger missing-event alerts.
                self._drain()
            self._end_mark.create_text("end of input\n")
        return self._drain()

    def is_finished(self) -> bool:
        """Return whether ``finish`` has written the end-of-input marker, permanently closing event time."""
        return self._end_mark.exists()

    @contextmanager
    def live(
        self, every: Duration = "10 seconds"
    ) -> Iterator[dict[str, StreamingQuery]]:
        """Run all queries in the background for the duration of the context, and yield them keyed by name."""
        self._require_unfinished()
        with self._running(
            self._main() | self._relayed, processingTime=format_duration(every)
        ) as queries:
            yield queries

    def follow(self, every: Duration = "10 seconds") -> None:
        """Run until interrupted, or until a query stops or fails."""
        with self.live(every) as queries:
            while not any(query.awaitTermination(1) for query in queries.values()):
                pass

    def _late_test(self, override: Column | None) -> Column | None:
        return (
            override
            if override is not None or self.lateness is None
            else is_late_by(self.lateness)
        )

    def _add_input(
        self,
        validator: FeedValidator,
        source: LineSource,
        stream: DataFrame,
        schema: StructType | str,
    ) -> Self:
        self._gates[validator.name], self._streams[validator.name] = validator, stream
        self._paced |= isinstance(source, Files) and source.is_paced
        if validator.is_late is not None:
            template = validator.late(
                validator.screen(create_empty_df(self.spark, schema)).withColumn(
                    "clock", col("ts")
                )
            )
            existing_templates = (
                [self.results[LATE].changes([])] if LATE in self.results else []
            )
            self.folder(LATE, _union([*existing_templates, template]).schema)
        return self

    def _main(self) -> dict[str, DataStreamWriter]:
        if len(self._streams) == 1:
            [(name, stream)] = self._streams.items()
            return {
                MAIN: self._writer(
                    MAIN,
                    stream,
                    lambda raw_df, batch_id: self._receive({name: raw_df}, batch_id),
                )
            }

        if not self._collected:
            # Lines that already have sequence numbers are parsed before the union to avoid caching raw lines.
            parsed = self._parse(self._streams)
            writer = self._writer(
                MAIN,
                parsed.rows,
                lambda df, batch_id: self._process(parsed.over(df), batch_id),
            )
            return {MAIN: writer}

        def process_batch(raw_df: DataFrame, batch_id: int) -> None:
            with cached(raw_df):
                feeds = {
                    name: raw_df.filter(isnotnull(name)).select(f"{name}.*")
                    for name in self._streams
                }
                self._receive(feeds, batch_id)

        combined = _union(
            [
                stream.select(struct("*").alias(name))
                for name, stream in self._streams.items()
            ]
        )
        return {MAIN: self._writer(MAIN, combined, process_batch)}

    def _writer(
        self, name: str, stream: DataFrame, process: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints():
                process(batch_df, batch_id)
            if name == [MAIN, *self._relayed][-1]:
                self._forward()

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .queryName(f"{self.output}/{name}")
        )
        return writer.option(
            "checkpointLocation", str(self.internal / "checkpoints" / name)
        )

    def _receive(self, raw_feeds: dict[str, DataFrame], batch_id: int) -> None:
        """Assign ``seq`` to the lines that lack it, then parse and process the micro-batch."""
        sequenced_feeds = {
            name: self._collect(name, raw_feeds[name], batch_id)
            for name in self._collected
        }
        self._process(self._parse(raw_feeds | sequenced_feeds), batch_id)

    def _parse(self, raw_feeds: dict[str, DataFrame]) -> ParsedFeeds:
        feeds = {}
        for name, validator in self._gates.items():
            validated = validator.screen(raw_feeds[name])
            feeds[name] = (
                validated
                if self._needs_events(validator)
                else validated.filter(isnotnull("reason"))
            )
        return ParsedFeeds.of(feeds)

    def _needs_events(self, validator: FeedValidator) -> bool:
        """Return whether a feed's well-formed lines are needed by a step, or to number or validate later lines."""
        return (
            bool(self._steps)
            or validator.name in self._collected
            or validator.depends_on_order
        )

    def _process(self, parsed: ParsedFeeds, batch_id: int) -> None:
        previous_clock, feed_progress = self._read_progress(batch_id - 1)
        with cached(parsed.rows), ExitStack() as stack:
            validated = {
                name: stack.enter_context(
                    validator.admit(parsed, feed_progress.get(name, FeedProgress()))
                )
                for name, validator in self._gates.items()
            }
            if any(feed.has_rejected for feed in validated.values()):
                self.results[REJECTED].write(parsed.rejected(), batch_id)
            self._set_aside(LATE, [feed.late for feed in validated.values()], batch_id)

            clock = self._record_progress(
                batch_id, {name: feed.position for name, feed in validated.items()}
            )
            time_ranges = TimeRanges.covering(
                span for feed in validated.values() for span in feed.stretches
            )
            events_by_feed = {name: feed.events for name, feed in validated.items()}
            for step, on_clock in self._steps:
                if time_ranges or (on_clock and clock != previous_clock):
                    step(
                        MicroBatch(
                            batch_id,
                            events_by_feed,
                            time_ranges,
                            clock,
                            previous_clock,
                            parsed,
                        )
                    )

    def _collect(self, name: str, new_lines: DataFrame, batch_id: int) -> DataFrame:
        """Persist a source's lines with sequence numbers, so that a replay sees the same numbering."""
        _, feed_progress = self._read_progress(batch_id - 1)
        previous_progress = feed_progress.get(name, FeedProgress())
        with cached(new_lines):
            self._collected[name].write(
                assign_sequence_numbers(new_lines, previous_progress.seq or 0), batch_id
            )
        return self._collected[name].changes([batch_id])

    def _set_aside(
        self, name: str, feed_dfs: Sequence[DataFrame | None], batch_id: int
    ) -> None:
        if quarantined := [df for df in feed_dfs if df is not None]:
            schema_templates = (
                [self.results[name].changes([])]
                if len(quarantined) < len(feed_dfs)
                else []
            )
            self.results[name].write(
                _union([*quarantined, *schema_templates]), batch_id
            )

    def _record_progress(
        self, batch_id: int, feed_progress: dict[str, FeedProgress]
    ) -> datetime | None:
        """Persist each feed's progress and return the job's clock. A replay gets the clock of its first attempt."""
        clocks = (
            [END_OF_TIME]
            if self.is_finished()
            else [progress.clock for progress in feed_progress.values()]
        )
        clock = None if None in clocks else min(clocks)
        self._progress.write(
            json.dumps({"clock": clock, "feeds": feed_progress}, default=str), batch_id
        )
        return self._read_progress(batch_id)[0]

    def _read_progress(
        self, batch_id: int
    ) -> tuple[datetime | None, dict[str, FeedProgress]]:
        if batch_id < 0:
            return None, {}
        entry = json.loads(self._progress.read(batch_id))
        feed_progress = {
            name: FeedProgress(_time(clock), seq)
            for name, (clock, seq) in entry["feeds"].items()
        }
        return _time(entry["clock"]), feed_progress

    def _forward(self) -> None:
        for send_pending in self._forwarders:
            send_pending()

    def _require_unfinished(self) -> None:
        if self.is_finished():
            raise ValueError(
                f"the job in {self.output} has been finished; further input needs a new output folder"
            )

    def _drain(self) -> Self:
        """Run the queries until all available input is processed.

        If the input ends without new lines, Spark triggers no micro-batch to notify the steps, so an empty final
        batch is run here. Its id is logged first, so the feeds are never read again and the batch can be replayed.
        """
        final_batch_log = BatchMetadataLog(self.internal / "closing")
        if final_batch_log.last_id() < 0:
            self._run_available(self._main())
            last_id = self._progress.last_id()
            if self.is_finished() and self._read_progress(last_id)[0] != END_OF_TIME:
                final_batch_log.write("closing\n", last_id + 1)
        if final_batch_log.last_id() >= 0:
            empty_feeds = {
                name: create_empty_df(self.spark, stream.schema)
                for name, stream in self._streams.items()
            }
            with temporary_checkpoints():
                self._receive(empty_feeds, final_batch_log.last_id())
        for name, writer in self._relayed.items():
            self._run_available({name: writer})
        self._forward()
        return self

    def _run_available(self, writers: dict[str, DataStreamWriter]) -> None:
        with self._running(writers, availableNow=True) as queries:
            for query in queries.values():
                query.awaitTermination()

    @contextmanager
    def _running(
        self, writers: dict[str, DataStreamWriter], **trigger
    ) -> Iterator[dict[str, StreamingQuery]]:
        queries = {}
        try:
            with default_settings(self.spark, self._preferred_settings()):
                for name, writer in writers.items():
                    queries[name] = writer.trigger(**trigger).start()
            yield queries
        finally:
            for query in queries.values():
                query.stop()

    def _preferred_settings(self) -> dict[str, str]:
        """Return the default Spark config for the job's queries. Explicit session settings take precedence."""
        package = "org.apache.spark.sql.execution.streaming"
        cores = self.spark.sparkContext.defaultParallelism
        settings = {
            # Keep state off-heap, and upload only each micro-batch's changes.
            "spark.sql.streaming.stateStore.providerClass": f"{package}.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # Each partition has a state store, and the partition count is fixed on the first run.
            "spark.sql.shuffle.partitions": str(
                cores if is_single_machine(self.spark) else max(cores, 200)
            ),
        }
        if self.output.is_on_local_disk():
            # On local disks the default manager starts several subprocesses for every rename.
            manager_class = (
                f"{package}.checkpointing.FileSystemBasedCheckpointFileManager"
            )
            settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
        return settings


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _time(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)
