"""Shoppers' ways from a view to a purchase, from ``(seq, user_id, item_id, category_id, behavior, ts)`` events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from eventlens.analytics.behaviors import BUY, CART, FAVOURITE, VIEW, is_behavior
from eventlens.functions.nulls import known
from eventlens.functions.time import Duration
from eventlens.operators.patterns import match_consecutive, followed_by
from eventlens.operators.skew import skew_aware_join


def view_cart_buy_runs(
    behaviors: DataFrame, within: Duration = "15 minutes"
) -> DataFrame:
    """Find strictly consecutive view, cart and buy events by the same user for the same item.

    Returns ``(buy_seq, user_id, item_id, view_ts, cart_ts, buy_ts)``.
    """
    events = behaviors.filter(known("user_id", "ts")).select(
        "user_id", "item_id", "behavior", "ts", "seq"
    )
    matches = match_consecutive(
        events,
        ["user_id"],
        {"view": is_behavior(VIEW), "cart": is_behavior(CART), "buy": is_behavior(BUY)},
        within,
    )
    return matches.filter(
        "view.item_id = cart.item_id AND cart.item_id = buy.item_id"
    ).selectExpr(
        "buy.seq AS buy_seq",
        "user_id",
        "buy.item_id",
        "view.ts AS view_ts",
        "cart.ts AS cart_ts",
        "buy.ts AS buy_ts",
    )


def cart_abandonment(behaviors: DataFrame, within: Duration = "24 hours") -> DataFrame:
    """Label each cart event ``bought`` if a purchase follows within the time limit, otherwise ``abandoned``.

    One purchase can match multiple cart events.
    Returns ``(cart_seq, user_id, item_id, status, cart_ts, buy_ts, deadline)``.
    """
    events = behaviors.filter(known("user_id", "item_id", "ts"))
    return followed_by(
        events, ["user_id", "item_id"], is_behavior(CART), is_behavior(BUY), within
    ).selectExpr(
        "seq AS cart_seq",
        "user_id",
        "item_id",
        "if(followed_ts IS NULL, 'abandoned', 'bought') AS status",
        "ts AS cart_ts",
        "followed_ts AS buy_ts",
        "deadline",
    )


def purchase_funnel(behaviors: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach each funnel stage, per category.

    The stages, in order, are ``viewed``, ``chosen`` (added to cart or favourites) and ``bought``.
    Returns ``(category_id, viewed, chosen, bought, conversion)``.
    """
    funnel_keys = ["category_id", "user_id", "item_id"]
    events = behaviors.filter(known(*funnel_keys, "ts"))
    ts = col("ts")
    viewed = (
        events.filter(is_behavior(VIEW, BUY))
        .groupBy(*funnel_keys)
        .agg(
            F.min(when(is_behavior(VIEW), ts)).alias("first_view"),
            F.max(when(is_behavior(BUY), ts)).alias("last_buy"),
        )
        .filter(known("first_view"))
    )
    chosen = (
        skew_aware_join(
            events.filter(is_behavior(CART, FAVOURITE)),
            viewed,
            funnel_keys,
            row_id="seq",
            how="inner",
        )
        .filter(ts >= col("first_view"))
        .groupBy(*funnel_keys)
        .agg(coalesce(bool_or(ts <= col("last_buy")), lit(False)).alias("then_bought"))
    )
    return (
        viewed.unionByName(chosen, allowMissingColumns=True)
        .groupBy("category_id")
        .agg(
            count("first_view").alias("viewed"),
            count("then_bought").alias("chosen"),
            count_if("then_bought").alias("bought"),
        )
        .withColumn("conversion", col("bought") / col("viewed"))
    )
