"""Micro-batch ingestion: each line is parsed once, then classified as valid, malformed or late.

Lateness is evaluated per line against the feed's clock, the maximum event time of the lines that
arrived earlier. Unlike a watermark, the clock does not depend on micro-batch boundaries.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import (
    Duration,
    interval,
    seconds_between,
    to_epoch,
    utc_time,
)
from eventlens.operators.timeline import Timeline
from eventlens.session import cached

LATE = "late"

# Sentinel clock value for a job whose input has ended.
END_OF_TIME = datetime(9000, 1, 1)

# Column holding the index of a row's feed among the job's feeds.
_FEED_NUMBER = "_feed_number"


@dataclass(frozen=True)
class ParsedFeeds:
    """A job's parsed feeds unioned into one batch or streaming DataFrame, so they share one cache and one scan.

    Attributes:
        rows: The rows of all feeds, with nulls in the columns that only other feeds have.
        columns: For each feed, a mapping from its column names to their names in ``rows``.
    """

    rows: DataFrame
    columns: Mapping[str, Mapping[str, str]]

    @classmethod
    def of(cls, feeds: Mapping[str, DataFrame]) -> Self:
        """Union the feeds. Columns are shared only when name and type match, so no value is cast."""
        types, columns, feed_dfs = {}, {}, []
        for index, (feed, df) in enumerate(feeds.items()):
            types = dict(df.dtypes) | types
            columns[feed] = {
                name: name if dtype == types[name] else f"{feed}_{name}"
                for name, dtype in df.dtypes
            }
            feed_dfs.append(
                df.toDF(*columns[feed].values()).withColumn(_FEED_NUMBER, lit(index))
            )
        return cls(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
            ),
            columns,
        )

    def over(self, batch_df: DataFrame) -> Self:
        """Return a copy backed by one micro-batch of the unioned stream."""
        return replace(self, rows=batch_df)

    def is_from(self, feed: str) -> Column:
        return col(_FEED_NUMBER) == self._number(feed)

    def column(self, feed: str, name: str) -> Column:
        return col(f"`{self.columns[feed][name]}`")

    def rows_of(self, feed: str) -> DataFrame:
        feed_cols = [self.column(feed, name).alias(name) for name in self.columns[feed]]
        return self.rows.filter(self.is_from(feed)).select(*feed_cols)

    def tallies_of(self, feed: str) -> list[Row]:
        return [
            row for row in self._all_tallies if row[_FEED_NUMBER] == self._number(feed)
        ]

    def well_formed(self) -> DataFrame:
        return self.rows.filter(isnull("reason"))

    def rejected(self) -> DataFrame:
        return self.rows.filter(isnotnull("reason"))

    @cached_property
    def _all_tallies(self) -> list[Row]:
        return _collect_batch_stats(self.rows, _FEED_NUMBER)

    def _number(self, feed: str) -> int:
        return list(self.columns).index(feed)


@dataclass(frozen=True)
class MicroBatch:
    """The accepted events of one trigger.

    Attributes:
        id: Increments by one per batch. After a crash, the last batch is replayed with the same content.
        feeds: Each feed's events, keyed by feed name.
        times: The event-time ranges covering those events.
        clock: The event time that all feeds have reached, once each has produced an event.
        previous_clock: The clock before this batch.
        parsed: The union of all feeds' rows, before late rows are filtered out.
    """

    id: int
    feeds: Mapping[str, DataFrame]
    times: TimeRanges
    clock: datetime | None
    previous_clock: datetime | None = None
    parsed: ParsedFeeds | None = None

    @property
    def events(self) -> DataFrame:
        """The events of a batch with exactly one feed."""
        [events] = self.feeds.values()
        return events


class FeedProgress(NamedTuple):
    """A feed's high-water marks: its maximum event time and sequence number."""

    clock: datetime | None = None
    seq: int | None = None


@dataclass(frozen=True)
class FeedBatch:
    """One feed's part of a micro-batch. ``late`` is ``None`` if there are no late lines."""

    events: DataFrame
    has_rejected: bool
    late: DataFrame | None
    stretches: Sequence[tuple[datetime, datetime]]
    position: FeedProgress


@dataclass(frozen=True)
class FeedValidator:
    """Validates a feed's lines to determine which ones a job processes.

    Attributes:
        name: The feed's name.
        parse: Parses raw rows into typed columns, ``ts``, and a ``reason`` that is null for valid rows.
        is_late: A predicate on ``ts`` and ``clock``, or ``None`` to disable the lateness check.
        max_lead: If set, a line whose ``ts`` exceeds ``received_at`` by more than this is rejected as ``future_time``.
        in_order: Whether results depend on arrival order, which is then enforced.
        clocked: Whether to add the ``clock`` at arrival to each event even without a lateness check.
        unused: Columns to drop after validation because nothing downstream reads them.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    is_late: Column | None = None
    max_lead: Duration | None = None
    in_order: bool = False
    clocked: bool = False
    unused: Sequence[str] = ()

    @property
    def _needs_clock(self) -> bool:
        return self.clocked or self.is_late is not None

    @property
    def depends_on_order(self) -> bool:
        """Whether processing a line depends on the lines that arrived before it."""
        return self.in_order or self._needs_clock

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw batch or streaming rows. Only rejected rows have a ``reason`` and keep their ``line``."""
        df, reason = self.parse(raw_df), col("reason")
        if self.max_lead is not None:
            exceeds_max_lead = col("ts") > col("received_at") + interval(self.max_lead)
            df = df.withColumn(
                "reason", coalesce(reason, when(exceeds_max_lead, "future_time"))
            )
        if "line" in df.columns:
            df = df.withColumn("line", when(reason.isNotNull(), col("line")))
        return df.drop(*self.unused)

    @contextmanager
    def admit(self, parsed: ParsedFeeds, progress: FeedProgress) -> Iterator[FeedBatch]:
        """Classify this feed's rows in a cached micro-batch, given its ``progress`` before the batch.

        If a ``clock`` column is added, the resulting rows stay cached until the context exits.
        """
        df = parsed.rows_of(self.name)
        reason = col("reason")
        with ExitStack() as stack:
            if self._needs_clock:
                final_reason = (
                    reason
                    if self.is_late is None
                    else coalesce(reason, when(self.is_late, LATE))
                )
                df = stack.enter_context(
                    cached(_with_clock(df, progress).withColumn("reason", final_reason))
                )
                stats = _collect_batch_stats(df)
            else:
                stats = parsed.tallies_of(self.name)
            self._check_order(progress, [row.first_seq for row in stats])
            reasons = {row.reason for row in stats}
            time_ranges = [(row.first, row.last) for row in stats if row.reason is None]
            yield FeedBatch(
                events=df.filter(reason.isNull()).drop("feed", "reason", "line"),
                has_rejected=bool(reasons - {None, LATE}),
                late=self.late(df) if LATE in reasons else None,
                stretches=time_ranges,
                position=FeedProgress(
                    _max_non_null(progress.clock, *(end for _, end in time_ranges)),
                    _max_non_null(progress.seq, *(row.last_seq for row in stats)),
                ),
            )

    def late(self, classified_df: DataFrame) -> DataFrame:
        """Return the late events, each with its lag behind the clock in seconds."""
        late_events = classified_df.filter(col("reason") == LATE)
        with_lag = late_events.withColumn(
            "behind_s", seconds_between(col("ts"), col("clock"))
        )
        return with_lag.drop("reason", "line", "clock", "delivery")

    def _check_order(
        self, progress: FeedProgress, first_seqs: Sequence[int | None]
    ) -> None:
        min_seq = min((seq for seq in first_seqs if seq is not None), default=None)
        if (
            self.depends_on_order
            and None not in (min_seq, progress.seq)
            and min_seq <= progress.seq
        ):
            raise ValueError(
                f"{self.name} delivered seq {min_seq} after seq {progress.seq}, but this job depends on the order of "
                "arrival; deliver the files in seq order, to a new output folder"
            )


def is_late_by(lateness: Duration) -> Column:
    """Return a predicate for events at least ``lateness`` behind the clock. A ``ts`` equal to it is never late."""
    return (col("ts") + interval(lateness) <= col("clock")) & (col("ts") < col("clock"))


def get_event_time_ranges(events: DataFrame) -> TimeRanges:
    """Return the time ranges covering the events' ``ts`` values."""
    return TimeRanges.covering(
        (bounds.first, bounds.last) for bounds in _collect_hourly_bounds(events, [])
    )


def _collect_batch_stats(df: DataFrame, *keys: str) -> list[Row]:
    """Collect the min and max event time and sequence number, grouped by ``keys``, ``reason`` and hour."""
    seq = col("seq") if "seq" in df.columns else lit(None).cast("long")
    return _collect_hourly_bounds(
        df,
        [*keys, "reason"],
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
    )


def _collect_hourly_bounds(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> list[Row]:
    """Collect the ``first`` and ``last`` event time per non-empty hour, so an old outlier does not widen a range."""
    per_hour = df.groupBy(*keys, to_epoch(col("ts"), "1 hour"))
    return per_hour.agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), *aggregates
    ).collect()


def _with_clock(df: DataFrame, progress: FeedProgress) -> DataFrame:
    """Add the ``clock`` at each row's arrival. Without ``seq``, rows are unordered and all get the pre-batch clock."""
    if "seq" not in df.columns:
        return df.withColumn("clock", utc_time(progress.clock))
    max_valid_ts = (F.max, when(isnull("reason"), col("ts")))
    clock_df = (
        Timeline.of(df, ["feed"], ["seq"], is_cached=True)
        .running(clock=max_valid_ts, inclusive=False)
        .rows
    )
    return clock_df.withColumn("clock", greatest("clock", utc_time(progress.clock)))


def _max_non_null(*values):
    return max((value for value in values if value is not None), default=None)
