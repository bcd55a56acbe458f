"""Page views and visitors over time, from ``(seq, user_id, item_id, category_id, behavior, ts)`` events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
)

from eventlens.analytics.behaviors import (
    ALL_BEHAVIORS,
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    is_behavior,
    views,
)
from eventlens.functions.hashing import BITMAP_BITS, BITMAP_SEED, bitmap_position
from eventlens.functions.time import Duration, to_epoch, utc_day
from eventlens.operators.distinct import (
    count_set_bits,
    running_distinct,
    sliding_distinct,
    window_distinct,
    with_bitmap_position,
)
from eventlens.operators.windows import SlidingWindows, aggregate_tumbling_windows


def page_views(behaviors: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Count views per tumbling window in a batch or streaming DataFrame: ``(window_end, pv)``."""
    return aggregate_tumbling_windows(
        views(behaviors), [], size, count("*").alias("pv")
    )


def unique_visitors(behaviors: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Return the exact count of distinct users with a view per tumbling window: ``(window_end, uv)``."""
    return window_distinct(views(behaviors, "user_id"), "user_id", size).toDF(
        "window_end", "uv"
    )


def bitmap_visitors(
    behaviors: DataFrame,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
) -> DataFrame:
    """Estimate unique visitors per tumbling window using a bitmap, which never overcounts: ``(window_end, uv)``."""
    return count_set_bits(size, "uv").run(
        with_bitmap_position(views(behaviors, "user_id"), "user_id", bits, seed)
    )


def bitmap_sizing(
    behaviors: DataFrame,
    bitmap_sizes: Sequence[int] = (1 << 10, 1 << 20, 1 << 27, 1 << 29),
    size: Duration = "1 hour",
) -> DataFrame:
    """Measure the visitor undercount caused by hash collisions for each bitmap size.

    Every bitmap size must divide the largest, so that one hash per visitor can be reused for all sizes.
    Returns ``(window_end, bits, uv, bitmap_uv, lost_share)``.
    """
    max_bits = max(bitmap_sizes)
    if any(max_bits % bits for bits in bitmap_sizes):
        raise ValueError(f"every size must divide the largest, got {bitmap_sizes}")
    return (
        aggregate_tumbling_windows(
            views(behaviors, "user_id"), ["user_id"], size, count("*")
        )
        .withColumn("position", bitmap_position("user_id", max_bits))
        .withColumn(
            "bits", explode(lit(sorted(set(bitmap_sizes))).cast("array<bigint>"))
        )
        .groupBy("window_end", "bits")
        .agg(
            count("*").alias("uv"),
            count_distinct(col("position") % col("bits")).alias("bitmap_uv"),
        )
        .withColumn("lost_share", (col("uv") - col("bitmap_uv")) / col("uv"))
    )


def running_unique_visitors(
    behaviors: DataFrame, size: Duration = "1 hour"
) -> DataFrame:
    """Return each view with its window's running unique visitor count: ``(seq, user_id, ts, window_end, uv)``."""
    running_counts = running_distinct(
        views(behaviors, "user_id", "ts").select("seq", "user_id", "ts"),
        "user_id",
        size,
    )
    return running_counts.select(
        "seq", "user_id", "ts", "window_end", col("distinct").alias("uv")
    )


def sliding_unique_visitors(
    behaviors: DataFrame, size: Duration = "1 hour", slide: Duration = "5 minutes"
) -> DataFrame:
    """Return exact view and unique visitor counts per sliding window: ``(window_start, window_end, pv, uv)``."""
    counts = sliding_distinct(
        views(behaviors), "user_id", [], SlidingWindows(size, slide)
    )
    return counts.withColumnsRenamed({"cnt": "pv", "distinct": "uv"})


def traffic_overview(behaviors: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Summarize traffic per tumbling window: ``(window_end, views, carts, favs, buys, visitors, new_visitors, buyers)``.

    Events with a null ``user_id`` are included in event counts but excluded from user counts. A visitor
    is new in the window of their earliest view.
    """
    behavior_codes = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}
    count_exprs = [
        count_if(is_behavior(code)).alias(name) for name, code in behavior_codes.items()
    ]
    is_visitor = isnotnull("user_id") & (col("views") > 0)
    return (
        aggregate_tumbling_windows(
            behaviors.filter(is_behavior(*ALL_BEHAVIORS)),
            ["user_id"],
            size,
            *count_exprs,
        )
        .withColumn(
            "first_visit",
            F.min(when(is_visitor, col("window_end"))).over(
                Window.partitionBy("user_id")
            ),
        )
        .groupBy("window_end")
        .agg(
            *[F.sum(name).alias(name) for name in behavior_codes],
            count_if(is_visitor).alias("visitors"),
            count_if(col("first_visit") == col("window_end")).alias("new_visitors"),
            count_if(isnotnull("user_id") & (col("buys") > 0)).alias("buyers"),
        )
    )


def visitor_retention(behaviors: DataFrame) -> DataFrame:
    """Compute visitor retention by daily cohort: ``(cohort_day, day_offset, visitors, cohort_size, retention)``."""
    active_days = (
        views(behaviors, "user_id", "ts")
        .select("user_id", utc_day(col("ts")).alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def mean_event_time(
    behaviors: DataFrame,
    keys: Sequence[str] = ("category_id",),
    size: Duration = "1 hour",
) -> DataFrame:
    """Compute the mean event time in epoch seconds per window and key.

    The sum uses a decimal type, because five billion events would overflow a ``BIGINT``.
    Returns ``(window_end, *keys, cnt, mean_epoch_s, truncated_epoch_s)``.
    """
    epoch_sum = F.sum(to_epoch(col("ts")).cast("decimal(18, 0)"))
    return aggregate_tumbling_windows(
        behaviors, keys, size, count("*").alias("cnt"), epoch_sum.alias("total")
    ).selectExpr(
        "* EXCEPT (total)",
        "double(total) / cnt AS mean_epoch_s",
        "total div cnt AS truncated_epoch_s",
    )
