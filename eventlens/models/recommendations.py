"""Personalized item recommendations based on each user's category affinity.

A user is modelled as picking a category by their own affinity, smoothed towards the global distribution, and
then an item by its popularity in that category. Their best unseen items are therefore among the top unseen
items of a few popularity rankings (the ``shelf`` column): one per category they have interacted with, and a
global one. That gives the model's exact top N without scoring the cross join of users and items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    mode,
    struct,
    when,
)

from eventlens.analytics.behaviors import ALL_BEHAVIORS, is_behavior
from eventlens.functions.nulls import known
from eventlens.functions.time import utc_time
from eventlens.operators.ranking import top_n
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import Timeline
from eventlens.session import checkpoint

_GLOBAL_SCOPE = "all"


def recommend_items(
    behaviors: DataFrame, cutoff: str, n: int = 10, smoothing: float = 10.0
) -> DataFrame:
    """Recommend ``n`` items each user has not interacted with before ``cutoff``: ``(user_id, rank, item_id, score)``.

    The global category distribution counts as ``smoothing`` of a user's own items. A user gets fewer
    recommendations only if fewer unseen items remain. Scores are comparable only within one user.
    """
    history = behaviors.filter(
        known("user_id", "item_id")
        & is_behavior(*ALL_BEHAVIORS)
        & (col("ts") < utc_time(cutoff))
    )
    seen = checkpoint(
        history.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        )
    )
    rankings = checkpoint(_rank_items_by_popularity(seen))
    item_ranks = rankings.groupBy("item_id").agg(
        collect_list(struct("shelf", "place")).alias("places")
    )
    seen_ranks = skew_aware_join(
        seen, item_ranks, ["item_id"], row_id="user_id"
    ).select("user_id", inline("places"))
    unseen_ranks = checkpoint(_find_first_unseen_ranks(seen_ranks, n))
    candidates = skew_aware_join(
        unseen_ranks, rankings, ["shelf", "place"], row_id="user_id", how="inner"
    )

    affinity = when(col("shelf") == _GLOBAL_SCOPE, 0).otherwise(
        col("taken") / col("shelf_users")
    )
    score = col("users") * (affinity + smoothing / max(seen.count(), 1))
    scored = candidates.groupBy("user_id", "item_id").agg(F.max(score).alias("score"))
    return top_n(scored, ["user_id"], [desc("score"), "item_id"], n).select(
        "user_id", "rank", "item_id", "score"
    )


def _rank_items_by_popularity(seen: DataFrame) -> DataFrame:
    """Rank each item in its most frequent category and globally: ``(shelf, place, item_id, users, shelf_users)``."""
    modal_category = coalesce(
        mode("category_id", deterministic=True).cast("string"), lit("none")
    )
    item_popularity = (
        seen.groupBy("item_id")
        .agg(count("*").alias("users"), modal_category.alias("category"))
        .select(
            "item_id",
            "users",
            (-col("users")).alias("rarity"),
            explode(array("category", lit(_GLOBAL_SCOPE))).alias("shelf"),
        )
    )
    return (
        Timeline.of(item_popularity, ["shelf"], ["rarity", "item_id"])
        .running(place=(F.sum, lit(1)), above=(F.sum, col("users")))
        .running(below=(F.sum, col("users")), reverse=True)
        .rows.selectExpr(
            "shelf", "place", "item_id", "users", "above + below - users AS shelf_users"
        )
    )


def _find_first_unseen_ranks(seen_ranks: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` unseen ranks per user and ranking: ``(user_id, shelf, taken, place)``.

    The k-th unseen rank is k plus the number of seen ranks that have fewer than k unseen ones above them.
    """
    numbered = (
        Timeline.of(seen_ranks, ["user_id", "shelf"], ["place"]).numbered("nth").rows
    )
    unseen_above = col("place") - col("nth")
    unseen_ranks = array(*[k + count_if(unseen_above < k) for k in range(1, n + 1)])
    per_ranking = numbered.groupBy("user_id", "shelf").agg(
        count("*").alias("taken"), unseen_ranks.alias("free")
    )
    return per_ranking.select(
        "user_id", "shelf", "taken", explode("free").alias("place")
    )
