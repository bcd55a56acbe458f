"""Audience size estimates from small mergeable sketches, for when exact distinct counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from eventlens.analytics.behaviors import views
from eventlens.functions.time import interval, utc_day
from eventlens.operators.membership import might_contain
from eventlens.operators.windows import (
    PanedQuery,
    SlidingWindows,
    aggregate_tumbling_windows,
)
from eventlens.session import checkpoint

# Sketches keep 2^14 entries, for a standard error below 1%.
SKETCH_PRECISION = 14

_CATEGORIES_PER_BUCKET = 16


def visitor_estimates(windows: SlidingWindows) -> PanedQuery:
    """Build a query for views and estimated visitors using one sketch per pane: ``(window_end, pv, uv_estimate)``."""

    def merge_panes(panes: DataFrame) -> DataFrame:
        return windows.merge(panes, [], *_merge_summary_aggs()).drop("window_start")

    merge_aggs = [F.sum("pv").alias("pv"), hll_union_agg("visitors").alias("visitors")]
    return PanedQuery(windows, [], merge_panes, _view_summary_aggs(), merge_aggs)


def hourly_summaries(behaviors: DataFrame) -> DataFrame:
    """Build one summary of at most 16 KiB per hour and category: ``(window_end, category_id, pv, visitors)``."""
    return aggregate_tumbling_windows(
        views(behaviors, "user_id", "category_id"),
        ["category_id"],
        "1 hour",
        *_view_summary_aggs(),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up ``hourly_summaries`` to ``(level, day, category_id, pv, uv_estimate)``.

    The levels are ``day_category``, ``day``, ``category`` and ``all``.
    """
    level = get(
        lit(["day_category", "day", "category", "all"]), grouping_id().cast("int")
    )
    return (
        summaries.withColumn("day", utc_day(col("window_end") - interval("1 hour")))
        .cube("day", "category_id")
        .agg(level.alias("level"), *_merge_summary_aggs())
        .select("level", "day", "category_id", "pv", "uv_estimate")
    )


def audience_overlap(behaviors: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories.

    Returns ``(category_a, category_b, either_estimate, both_estimate)``. Views are aggregated to one theta
    sketch per category, which avoids a self-join on user. Sketches are then paired with a blocked cross
    join: each is hashed to a bucket and replicated to every block in that bucket's row and column.
    """
    sketches = checkpoint(
        views(behaviors, "user_id", "category_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", SKETCH_PRECISION).alias("audience"))
    )
    num_buckets = sketches.count() // _CATEGORIES_PER_BUCKET + 1

    def replicate_sketches(
        side: str, hash_bucket_col: str, replica_bucket_col: str
    ) -> DataFrame:
        return sketches.selectExpr(
            f"category_id AS category_{side}",
            f"audience AS {side}",
            f"pmod(hash(category_id), {num_buckets}) AS {hash_bucket_col}",
            f"explode(sequence(0, {num_buckets - 1})) AS {replica_bucket_col}",
        )

    joined = replicate_sketches("a", "x", "y").join(
        replicate_sketches("b", "y", "x").hint("merge"), ["x", "y"]
    )
    pairs = joined.filter("category_a < category_b")
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_PRECISION))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_estimate"),
        intersection_size.alias("both_estimate"),
    )


def returning_visitors(behaviors: DataFrame, known_users: DataFrame) -> DataFrame:
    """Check each user against a stored Bloom filter: ``(user_id, event_count, seen_before)``."""
    user_counts = (
        behaviors.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("event_count"))
    )
    return might_contain(user_counts, "user_id", known_users, "seen_before")


def _view_summary_aggs() -> list[Column]:
    """Return the aggregates for the view count ``pv`` and the HyperLogLog sketch ``visitors``."""
    return [
        count("*").alias("pv"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("visitors"),
    ]


def _merge_summary_aggs() -> list[Column]:
    """Return the aggregates that merge view summaries into ``pv`` and ``uv_estimate``."""
    return [
        F.sum("pv").alias("pv"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
    ]
