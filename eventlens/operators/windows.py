"""Tumbling and sliding event-time windows.

Windows are epoch-aligned, start-inclusive and end-exclusive. Empty windows produce no rows.

Spark's built-in sliding ``window`` copies every event into each window that contains it: 720 copies for a
one-hour window with a five-second slide. Here events are pre-aggregated into *panes*, the longest tumbling
intervals that never cross a window boundary (Li et al., "No Pane, No Gain", 2005). Counts are optimized further:
a pane maps to a *span* of consecutive window numbers, and totals change only at the endpoints of a span.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from math import ceil, gcd
from typing import Self

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lead,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    window,
)

from eventlens.functions.time import (
    Duration,
    as_timedelta,
    format_duration,
    from_epoch,
    from_instant,
    interval,
    to_micros,
    to_epoch,
)

# The watermarked copy of ``ts``, present on streams that limit lateness.
EVENT_TIME = "event_time"


class SlidingWindows:
    """Windows of ``size`` that start every ``slide``; window number k starts k slides after the epoch."""

    def __init__(self, size: Duration, slide: Duration | None = None):
        self.size = as_timedelta(size)
        self.slide = self.size if slide is None else as_timedelta(slide)
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(
                f"the slide must be positive and at most the size, got {self.slide} and {self.size}"
            )
        self.pane = timedelta(
            microseconds=gcd(to_micros(self.size), to_micros(self.slide))
        )
        self.overlap = ceil(self.size / self.slide)

    def first(self, ts: Column) -> Column:
        """Return the number of the earliest window that contains ``ts``."""
        return to_epoch(ts - interval(self.size), self.slide) + 1

    def last(self, ts: Column) -> Column:
        """Return the number of the latest window that contains ``ts``."""
        return to_epoch(ts, self.slide)

    def spans(self, panes: DataFrame) -> DataFrame:
        """Replace ``pane_end`` with the numbers of the ``first`` and ``last`` windows that contain the pane."""
        start = col("pane_end") - interval(self.pane)
        return panes.withColumns(
            {"first": self.first(start), "last": self.last(start)}
        ).drop("pane_end")

    def bounds(self, df: DataFrame) -> DataFrame:
        """Replace the window ``number`` with leading ``window_start`` and ``window_end`` columns."""
        start = from_epoch(col("number"), self.slide)
        end = start + interval(self.size)
        return df.select(
            start.alias("window_start"), end.alias("window_end"), "*"
        ).drop("number")

    def merge(
        self, panes: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Merge per-pane partial aggregates into ``(window_start, window_end, *keys, *aggregates)``."""
        return self.bounds(
            explode_spans(self.spans(panes)).groupBy("number", *keys).agg(*aggregates)
        )


@dataclass(frozen=True)
class PanedQuery:
    """A two-phase windowed aggregation, so that one definition serves both batch and streaming.

    Events are reduced to ``aggregates`` per pane and ``keys``, by default the event count ``cnt``.
    ``finish`` turns those panes into the final result, which has a ``window_end`` column. Streaming also
    requires ``merges``, the aggregates that combine partial results for the same pane.
    """

    windows: SlidingWindows
    keys: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]
    aggregates: Sequence[Column] = field(
        default_factory=lambda: [count("*").alias("cnt")]
    )
    merges: Sequence[Column] = field(
        default_factory=lambda: [F.sum("cnt").alias("cnt")]
    )

    def panes(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate batch or streaming events into panes: ``(pane_end, *keys, *aggregates)``."""
        panes = aggregate_tumbling_windows(
            events, self.keys, self.windows.pane, *self.aggregates
        )
        return panes.withColumnRenamed("window_end", "pane_end")

    def run(self, events: DataFrame) -> DataFrame:
        """Run both phases on a batch DataFrame."""
        return self.finish(self.panes(events))

    def then(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of this query that applies ``func`` to its result."""
        return replace(self, finish=lambda panes: func(self.finish(panes)))


def aggregate_tumbling_windows(
    events: DataFrame, keys: Sequence[str], size: Duration, *aggregates: Column
) -> DataFrame:
    """Aggregate batch or streaming events per tumbling window of ``ts``: ``(window_end, *keys, *aggregates)``."""
    has_watermark = events.isStreaming and EVENT_TIME in events.columns
    grouped = events.groupBy(
        window(EVENT_TIME if has_watermark else "ts", format_duration(size)), *keys
    )
    end = from_instant(col("window.end")) if has_watermark else col("window.end")
    return grouped.agg(*aggregates).select(end.alias("window_end"), "*").drop("window")


def sum_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_length: int,
    counts: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum overlapping spans ``(*keys, first, last, *counts)`` into disjoint spans with the same columns.

    Uses a sweep line: each span emits a positive delta at its start and a negative delta after its end,
    and a running sum gives the totals in between. The sum is partitioned into blocks, so a task sorts one
    key's pre-aggregated spans for one block. Blocks are much longer than ``max_length``, the maximum span
    length, so few spans are split. Spans where the first count is zero are dropped.
    """
    block_size = 16 * max_length
    start_delta = f"struct(greatest(first, _block) AS first, {', '.join(f'`{name}`' for name in counts)})"
    end_delta = f"struct(least(last + 1, _block + {block_size}) AS first, {', '.join(f'-`{name}` `{name}`' for name in counts)})"
    block_window = Window.partitionBy(*keys, "_block").orderBy("first")
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [F.sum(name).over(running_frame).alias(name) for name in counts]
    return (
        spans.where("first <= last")
        .selectExpr(
            "*",
            f"explode(sequence(first - pmod(first, {block_size}), last, {block_size})) AS _block",
        )
        .select(*keys, "_block", expr(f"inline(array({start_delta}, {end_delta}))"))
        .select(
            *keys,
            "first",
            (lead("first").over(block_window) - 1).alias("last"),
            *totals,
        )
        .where(f"first <= last AND `{counts[0]}` > 0")
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per window ``number`` from ``first`` to ``last``, inclusive."""
    return spans.selectExpr(
        "* EXCEPT (first, last)", "explode(sequence(first, last)) AS number"
    )


def build_count_query(keys: Sequence[str], windows: SlidingWindows) -> PanedQuery:
    """Build a query that counts events per window and key: ``(window_start, window_end, *keys, cnt)``.

    The aggregation cost is independent of the window overlap.
    """

    def sum_pane_counts(panes: DataFrame) -> DataFrame:
        spans = windows.spans(panes)
        return windows.bounds(
            explode_spans(
                spans
                if windows.overlap == 1
                else sum_overlapping_spans(spans, keys, windows.overlap)
            )
        )

    return PanedQuery(windows, keys, sum_pane_counts)


def window_count(
    events: DataFrame,
    keys: Sequence[str],
    size: Duration,
    slide: Duration | None = None,
) -> DataFrame:
    """Run ``build_count_query`` on a batch DataFrame. With no ``keys``, count all events in each window."""
    return build_count_query(keys, SlidingWindows(size, slide)).run(events)


def window_sum_mean(
    events: DataFrame,
    value: Column,
    keys: Sequence[str],
    size: Duration,
    slide: Duration | None = None,
) -> DataFrame:
    """Compute the count, sum and mean per window and key: ``(window_start, window_end, *keys, cnt, total, mean)``.

    ``cnt`` counts all events; ``total`` and ``mean`` ignore null values.
    """
    windows = SlidingWindows(size, slide)
    partial_aggs = [
        count("*").alias("cnt"),
        count(value).alias("known"),
        F.sum(value).alias("total"),
    ]
    mean = try_divide(F.sum("total"), F.sum("known")).cast("double")
    final_aggs = [
        F.sum("cnt").alias("cnt"),
        F.sum("total").alias("total"),
        mean.alias("mean"),
    ]
    return PanedQuery(
        windows,
        keys,
        lambda panes: windows.merge(panes, keys, *final_aggs),
        partial_aggs,
    ).run(events)


def window_statistic(
    events: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    size: Duration,
    statistic: Callable[[pd.DataFrame], dict],
    schema: str,
) -> DataFrame:
    """Compute a custom statistic on the distribution of events over ``subject_col``, per window and key.

    ``statistic`` receives a frequency table sorted by ``events``, where each row means that ``subjects``
    distinct values occurred ``events`` times each. It returns one value per column of ``schema``. The table
    describes the full distribution in at most sqrt(2n) rows for n events, so the largest group fits in one task.

    Returns ``(window_end, *keys, *schema)``.
    """
    group_cols = ["window_end", *keys]
    frequencies = (
        aggregate_tumbling_windows(
            events, [*keys, subject_col], size, count("*").alias("events")
        )
        .groupBy(*group_cols, "events")
        .agg(count("*").alias("subjects"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("events", "subjects"))).alias("_table"))
    )

    @pandas_udf(f"STRUCT<{schema}>")
    def compute_statistic(
        event_counts: pd.Series, subject_counts: pd.Series
    ) -> pd.DataFrame:
        tables = zip(event_counts, subject_counts, strict=True)
        return pd.DataFrame(
            [
                statistic(pd.DataFrame({"events": counts, "subjects": freq}))
                for counts, freq in tables
            ]
        )

    result = frequencies.withColumn(
        "_result", compute_statistic("_table.events", "_table.subjects")
    )
    return result.select(*group_cols, "_result.*")
