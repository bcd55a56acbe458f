"""Distinct counts per window: exact, running, and in a fixed-size bitmap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    window,
)

from eventlens.functions.hashing import BITMAP_BITS, BITMAP_SEED, bitmap_position
from eventlens.functions.time import Duration, format_duration, from_instant, period_end
from eventlens.operators.ranking import top_n
from eventlens.operators.timeline import EVENT_ORDER, Timeline
from eventlens.operators.windows import (
    EVENT_TIME,
    PanedQuery,
    SlidingWindows,
    explode_spans,
    sum_overlapping_spans,
    aggregate_tumbling_windows,
)


def window_distinct(events: DataFrame, value_col: str, size: Duration) -> DataFrame:
    """Compute the exact distinct count per tumbling window: ``(window_end, distinct)``.

    A stream needs a watermark and append mode. Its state is one row per open window and value, distributed
    across all tasks.
    """
    if not events.isStreaming:
        return aggregate_tumbling_windows(
            events, [], size, count_distinct(value_col).alias("distinct")
        )
    return (
        events.groupBy(window(EVENT_TIME, format_duration(size)), value_col)
        .count()
        .groupBy("window")
        .agg(count(value_col).alias("distinct"))
        .select(from_instant(col("window.end")).alias("window_end"), "distinct")
    )


def sliding_distinct(
    events: DataFrame, value_col: str, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count events and exact distinct values per sliding window: ``(window_start, window_end, *keys, cnt, distinct)``.

    A value's pane adds 1 only to the windows that do not contain its previous pane. The required sort
    processes one row per pane, however many events the value has. Null values are excluded.
    """
    previous_last = lag("last").over(
        Window.partitionBy(*keys, value_col).orderBy("last", "first")
    )

    def aggregate_panes(panes: DataFrame) -> DataFrame:
        spans = (
            windows.spans(panes)
            .withColumn("_unreached", greatest("first", previous_last + 1))
            .select(
                *keys,
                "last",
                expr(
                    "stack(2, first, cnt, 0, _unreached, 0L, 1) AS (first, cnt, `distinct`)"
                )
            )
            .groupBy(*keys, "first", "last")
            .agg(F.sum("cnt").alias("cnt"), F.sum("distinct").alias("distinct"))
        )
        return windows.bounds(
            explode_spans(
                sum_overlapping_spans(spans, keys, windows.overlap, ["cnt", "distinct"])
            )
        )

    return PanedQuery(windows, [*keys, value_col], aggregate_panes).run(
        events.filter(isnotnull(value_col))
    )


def running_distinct(
    events: DataFrame,
    value_col: str,
    size: Duration,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add ``window_end`` and ``distinct``, the number of distinct values in the window up to each event.

    A marker row is inserted just before each value's first event in a window, and the markers are counted.
    """
    windowed = events.withColumns(
        {"window_end": period_end(col("ts"), size), "_is_event": lit(True)}
    )
    markers = (
        top_n(windowed, ["window_end", value_col], order, 1)
        .drop("rank")
        .withColumn("_is_event", lit(False))
    )
    timeline = Timeline.of(windowed, ["window_end"], [*order, "_is_event"])
    counted = timeline.over(windowed.unionByName(markers)).running(
        distinct=(F.sum, expr("int(NOT _is_event)"))
    )
    return counted.rows.filter("_is_event").drop("_is_event")


def with_bitmap_position(
    events: DataFrame, value_col: str, bits: int = BITMAP_BITS, seed: int = BITMAP_SEED
) -> DataFrame:
    """Add an id's position in a bitmap split into 4 KiB buckets: bucket number ``part`` and offset ``bit``."""
    hashed = events.withColumn("bit", bitmap_position(value_col, bits, seed) + 1)
    return hashed.withColumns(
        {"part": bitmap_bucket_number("bit"), "bit": bitmap_bit_position("bit")}
    )


def count_set_bits(size: Duration, output_col: str) -> PanedQuery:
    """Build a query that counts the set bits in each tumbling window's bitmap: ``(window_end, output_col)``.

    It expects events from ``with_bitmap_position``. Ids that hash to the same bit count once. The bitmap's
    buckets are distributed across tasks.
    """

    def aggregate_panes(panes: DataFrame) -> DataFrame:
        return panes.groupBy(col("pane_end").alias("window_end")).agg(
            F.sum(bitmap_count("bits")).alias(output_col)
        )

    partial_agg = bitmap_construct_agg("bit").alias("bits")
    merge_agg = bitmap_or_agg("bits").alias("bits")
    return PanedQuery(
        SlidingWindows(size), ["part"], aggregate_panes, [partial_agg], [merge_agg]
    )
