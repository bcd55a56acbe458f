"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from eventlens.functions.time import Duration, interval, to_micros, to_epoch


def session_fragments(
    events: DataFrame, keys: Sequence[str], gap: Duration, counts: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate events to ``(*keys, first_ts, last_ts, *counts)`` per time bucket of length ``gap``.

    A key's events in one bucket always belong to the same session, so they reduce to a single row.
    ``counts`` must be additive aggregates.
    """
    if to_micros(gap) == 0:
        raise ValueError("the gap must be positive")
    aggregates = [count.alias(name) for name, count in counts.items()]
    by_bucket = events.groupBy(*keys, to_epoch(col("ts"), gap).alias("_slot"))
    return by_bucket.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *aggregates
    ).drop("_slot")


def merge_session_fragments(
    fragments: DataFrame, keys: Sequence[str], gap: Duration, counts: Sequence[str]
) -> DataFrame:
    """Merge each key's fragments or sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        col("first_ts") <= max_previous_end + interval(gap), lit(False)
    )
    return (
        fragments.withColumn("_start", when(~is_same_session, col("first_ts")))
        .withColumn("first_ts", F.max("_start").over(window))
        .groupBy(*keys, "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *[F.sum(name).alias(name) for name in counts]
        )
    )
