"""Which items shoppers look at, from ``(seq, user_id, item_id, category_id, behavior, ts)`` events."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lag, struct, when

from eventlens.analytics.behaviors import views
from eventlens.functions.time import Duration, interval, utc_day
from eventlens.operators.graphs import page_rank
from eventlens.operators.ranking import most_frequent, ranking_report, top_n
from eventlens.operators.timeline import Timeline
from eventlens.operators.windows import (
    SlidingWindows,
    aggregate_tumbling_windows,
    window_statistic,
)


def hot_items(
    behaviors: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window: ``(window_end, rank, item_id, cnt)``."""
    return most_frequent("item_id", SlidingWindows(size, slide), n).run(
        views(behaviors, "item_id")
    )


def leaderboards(ranking: DataFrame) -> DataFrame:
    """Format a ``hot_items`` ranking as one text report per window: ``(window_end, report)``."""
    return ranking_report(ranking, "item_id", "top%d: item=%d views=%d")


def hot_items_by_category(behaviors: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` items per day and category: ``(day, category_id, rank, item_id, visitors, views)``.

    Items are ranked by distinct visitors, then by views, so reloads and crawlers cannot inflate an item's rank.
    """
    item_counts = (
        views(behaviors, "user_id", "item_id", "category_id", "ts")
        .groupBy(utc_day(col("ts")).alias("day"), "category_id", "item_id")
        .agg(count_distinct("user_id").alias("visitors"), count("*").alias("views"))
    )
    ranked = top_n(
        item_counts,
        ["day", "category_id"],
        [desc("visitors"), desc("views"), "item_id"],
        n,
    )
    return ranked.select("day", "category_id", "rank", "item_id", "visitors", "views")


def rising_items(
    behaviors: DataFrame, size: Duration = "1 hour", n: int = 3
) -> DataFrame:
    """Rank items by view gain over the prior window: ``(window_end, rank, item_id, views, previous_views, gain)``."""
    counts = aggregate_tumbling_windows(
        views(behaviors, "item_id"), ["item_id"], size, count("*").alias("views")
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_adjacent = lag("window_end").over(item_window) == col("window_end") - interval(
        size
    )
    gains = (
        counts.withColumn(
            "previous_views",
            when(is_adjacent, lag("views").over(item_window)).otherwise(0),
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .where("gain > 0")
    )
    ranked = top_n(gains, ["window_end"], [desc("gain"), "item_id"], n)
    return ranked.select(
        "window_end", "rank", "item_id", "views", "previous_views", "gain"
    )


def daily_item_views(behaviors: DataFrame) -> DataFrame:
    """Count views per day and item: ``(day, item_id, views, last_view_ts)``."""
    return (
        views(behaviors, "item_id", "ts")
        .groupBy(utc_day(col("ts")).alias("day"), "item_id")
        .agg(count("*").alias("views"), F.max("ts").alias("last_view_ts"))
    )


def item_transitions(
    behaviors: DataFrame, within: Duration = "30 minutes"
) -> DataFrame:
    """Count users' consecutive views of different items within the time limit: ``(item_id, next_item_id, moves)``."""
    item_views = views(behaviors, "user_id", "item_id", "ts").select(
        "user_id", "item_id", "ts", "seq"
    )
    return (
        Timeline.of(item_views, ["user_id"])
        .shifted(struct("item_id", "ts"), next=1)
        .rows.where(
            (col("next.item_id") != col("item_id"))
            & (col("next.ts") <= col("ts") + interval(within))
        )
        .groupBy("item_id", col("next.item_id").alias("next_item_id"))
        .agg(count("*").alias("moves"))
    )


def items_viewed_next(
    behaviors: DataFrame, within: Duration = "30 minutes", n: int = 3
) -> DataFrame:
    """Return the ``n`` items most often viewed after each item: ``(item_id, rank, next_item_id, moves, share)``.

    ``share`` is relative to all of the item's outgoing transitions, including those outside the top ``n``.
    """
    transitions = item_transitions(behaviors, within)
    outgoing_totals = transitions.groupBy("item_id").agg(
        F.sum("moves").alias("leaving")
    )
    ranked = top_n(transitions, ["item_id"], [desc("moves"), "next_item_id"], n).join(
        outgoing_totals, "item_id"
    )
    return ranked.select(
        "item_id",
        "rank",
        "next_item_id",
        "moves",
        (col("moves") / col("leaving")).alias("share"),
    )


def item_navigation_rank(
    behaviors: DataFrame,
    within: Duration = "30 minutes",
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on the item transition graph, favouring items that users navigate to: ``(item_id, score)``."""
    edges = item_transitions(behaviors, within).toDF("source", "target", "weight")
    return page_rank(edges, iterations, damping).toDF("item_id", "score")


def category_view_concentration(behaviors: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of daily item views per category: ``(day, category_id, views, item_count, gini)``.

    The coefficient is 0 if all viewed items have equal counts and approaches 1 if one item has nearly all views.
    """

    def compute_gini_stats(histogram: pd.DataFrame) -> dict:
        frequencies = histogram["subjects"]
        views_per_item = histogram["events"]
        item_count = frequencies.sum()
        total_views = (frequencies * views_per_item).sum()
        # Tied items occupy consecutive ranks, so each gets the mean weight of those ranks.
        weight = (2 * frequencies.cumsum() - frequencies - item_count) / item_count
        return {
            "views": total_views,
            "item_count": item_count,
            "gini": (weight * frequencies * views_per_item).sum() / total_views,
        }

    schema = "views BIGINT, item_count BIGINT, gini DOUBLE"
    daily_stats = window_statistic(
        views(behaviors, "item_id"),
        ["category_id"],
        "item_id",
        "1 day",
        compute_gini_stats,
        schema,
    )
    day = utc_day(col("window_end") - interval("1 day"))
    return daily_stats.select(
        day.alias("day"), "category_id", "views", "item_count", "gini"
    )
