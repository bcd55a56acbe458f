"""Watermarks for Spark's built-in stateful operators."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventlens.functions.time import Duration, as_timedelta, format_duration, to_instant
from eventlens.operators.windows import EVENT_TIME

# Watermarks have millisecond precision and start at the epoch. An event exactly at the watermark is late.
ONE_MILLISECOND = timedelta(milliseconds=1)


def with_event_time(
    events: DataFrame, lateness: Duration | None, event_time: Column | None = None
) -> DataFrame:
    """Add a watermark that trails the maximum ``event_time`` (``ts`` by default) by ``lateness``.

    Events for expired state are dropped. Zero lateness suits a feed in ascending order and still accepts equal
    timestamps. With ``None``, no watermark is set, nothing is dropped, and state is kept indefinitely.
    """
    if lateness is None:
        return events
    instant = to_instant(col("ts") if event_time is None else event_time)
    delay = max(as_timedelta(lateness), ONE_MILLISECOND)
    return events.withColumn(EVENT_TIME, instant).withWatermark(
        EVENT_TIME, format_duration(delay)
    )
