"""Data quality metrics for the raw feeds."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventlens.functions.time import seconds_between
from eventlens.operators.timeline import Timeline


def disorder_profile(
    feeds: Mapping[str, DataFrame], thresholds_s: Sequence[int] = (3, 61)
) -> DataFrame:
    """Measure how far events lag their feed's running maximum event time, to help choose the allowed lateness.

    Returns ``(feed, line_count, out_of_order, over_<threshold>s ..., max_lag_s)``.
    """
    tagged_feeds = [
        events.select(lit(name).alias("feed"), "seq", "ts")
        for name, events in feeds.items()
    ]
    timeline = Timeline.of(
        reduce(DataFrame.unionByName, tagged_feeds), ["feed"], ["seq"]
    )
    lag = col("lag_s")
    return (
        timeline.running(newest=(F.max, col("ts")))
        .rows.withColumn("lag_s", seconds_between(col("ts"), col("newest")))
        .groupBy("feed")
        .agg(
            count("*").alias("line_count"),
            count_if(lag > 0).alias("out_of_order"),
            *[
                count_if(lag > threshold).alias(f"over_{threshold}s")
                for threshold in thresholds_s
            ],
            F.max(lag).alias("max_lag_s"),
        )
    )
