"""Windows that close as the feed's event-time clock advances."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import Duration, interval, period_end, utc_time
from eventlens.operators.arrivals import add_reached_seq
from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.windows import SlidingWindows
from eventlens.session import cached
from eventlens.sinks.folders import BatchStateStore
from eventlens.sinks.upserts import UpsertTable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job

# Timestamp resolution: the smallest amount by which the clock can exceed a given time.
ONE_MICROSECOND = "1 microsecond"


class OpenWindows:
    """Counts per ``key`` in sliding windows, kept until the clock passes their end by the grace period ``patience``."""

    def __init__(
        self,
        job: Job,
        key: str,
        key_type: str,
        windows: SlidingWindows,
        patience: Duration,
    ):
        self._key = key
        self._windows = windows
        self._patience = patience
        schema = f"`{key}` {key_type}, first BIGINT, last BIGINT, cnt BIGINT"
        self._open = BatchStateStore(job.internal / "open_spans", schema)

    def are_all_closed(self) -> Column:
        """Return a predicate for events that arrived after all of their windows had closed."""
        return self._windows.last(col("ts")) < self._first_open(col("clock"))

    def rank(
        self, batch: MicroBatch, events: DataFrame, n: int, ranking: UpsertTable
    ) -> None:
        """Count each of the batch's ``events`` in those of its windows that were open when it arrived.

        Upserts the top ``n`` of every window that was open during the micro-batch into ``ranking``, then evicts
        closed windows from the state.
        """
        ts = col("ts")
        span_cols = {
            "first": self._windows.first(ts),
            "last": self._windows.last(ts),
            "cnt": lit(1),
        }
        new_spans = self._still_open(events.withColumns(span_cols), col("clock"))
        combined = new_spans.unionByName(self._open.read(before=batch.id))
        with cached(
            combined.groupBy(self._key, "first", "last").agg(F.sum("cnt").alias("cnt"))
        ) as spans:
            ranking.write(
                top_n_per_window(spans, self._key, self._windows, n), batch.id
            )
            self._open.write(self._still_open(spans, utc_time(batch.clock)), batch.id)

    def _first_open(self, clock: Column) -> Column:
        return self._windows.first(clock - interval(self._patience))

    def _still_open(self, spans: DataFrame, clock: Column) -> DataFrame:
        clipped = spans.withColumn("first", greatest("first", self._first_open(clock)))
        return clipped.filter("first <= last").select(*self._open.schema.names)


class WindowCloseTracker:
    """Tracks the line that closed each window: the first with an event time after the window end.

    A late event may populate an empty window long after it closed, so the first ``seq`` of each pane is retained.
    """

    def __init__(self, job: Job, windows: SlidingWindows):
        self._pane = windows.pane
        self._passed = BatchStateStore(
            job.internal / "passed_panes", "ts TIMESTAMP_NTZ, seq BIGINT"
        )

    def add_to(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Update the state from the batch and add ``closed_seq`` to ``df``, which must have a ``window_end`` column."""
        previous_pane_end = period_end(
            col("ts") - interval(ONE_MICROSECOND), self._pane
        ) - interval(self._pane)
        panes = batch.events.select(previous_pane_end.alias("ts"), "seq").union(
            self._passed.read(before=batch.id)
        )
        self._passed.write(panes.groupBy("ts").agg(F.min("seq").alias("seq")), batch.id)
        with_reached_seq = add_reached_seq(
            df, "window_end", self._passed.read(), row_id="window_end"
        )
        return with_reached_seq.withColumnRenamed("reached_seq", "closed_seq")


def affected_window_ends(batch: MicroBatch, size: Duration) -> TimeRanges:
    """Return ranges covering the ends of windows that contain the batch's events or that its clock just reached."""
    clock_range = (batch.previous_clock or datetime(1970, 1, 1), batch.clock)
    return TimeRanges.covering(
        [*batch.times.widened(later=size).stretches, clock_range]
    )


def report_finished_windows(
    job: Job,
    ranking: UpsertTable,
    size: Duration,
    render: Callable[[DataFrame], DataFrame],
) -> Job:
    """Add the output table ``reports (window_end, report)``, with a report for each finished window of ``ranking``.

    A window is finished when the clock reaches its end. A late line causes its finished windows to be
    re-rendered, and only the reports that changed are upserted.
    """
    reports = job.table(
        "reports", "window_end TIMESTAMP_NTZ, report STRING", [], "window_end"
    )

    def upsert_reports(batch: MicroBatch) -> None:
        ends = affected_window_ends(batch, size)
        rendered = render(
            ranking.read(times=ends).filter(col("window_end") <= utc_time(batch.clock))
        )
        reports.write(
            rendered.join(
                reports.read(batch.id, ends), ["window_end", "report"], "left_anti"
            ),
            batch.id,
        )

    return job.step(upsert_reports, on_clock=True)
