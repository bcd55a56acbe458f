"""Ad click metrics and click fraud detection over ``(seq, user_id, ad_id, province, city, ts)`` events.

Only clicks within the daily quota per user and ad are counted. Exceeding the quota never retracts clicks
that were already accepted, and does not affect the user's clicks on other ads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    least,
    lit,
    when,
)

from eventlens.analytics.behaviors import BUY, is_behavior
from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, utc_day
from eventlens.operators.matching import as_of_join
from eventlens.operators.quota import Quota
from eventlens.operators.windows import window_count

# Maximum number of accepted clicks per user, ad and day.
CLICK_LIMIT = 50

QUOTA_KEYS = ("user_id", "ad_id")


def filter_attributable_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks whose quota keys and timestamp are non-null."""
    return clicks.filter(known(*QUOTA_KEYS, "ts"))


def add_quota_status(
    clicks: DataFrame, limit: int = CLICK_LIMIT, period: Duration | None = "1 day"
) -> DataFrame:
    """Add each click's row number ``n`` within its period, and its ``status``: accepted, warned or blocked."""
    return Quota(QUOTA_KEYS, limit, period).judge(filter_attributable_clicks(clicks))


def accepted_clicks(
    clicks: DataFrame, limit: int = CLICK_LIMIT, period: Duration | None = "1 day"
) -> DataFrame:
    """Return the clicks within the quota."""
    return Quota(QUOTA_KEYS, limit, period).accepted(filter_attributable_clicks(clicks))


def to_blacklist_entries(warned_clicks: DataFrame, limit: int) -> DataFrame:
    """Convert clicks that exceeded the quota to blacklist entries: ``(user_id, ad_id, ts, msg)``."""
    return warned_clicks.select(
        *QUOTA_KEYS, "ts", lit(f"more than {limit} clicks on one ad").alias("msg")
    )


def click_blacklist(
    clicks: DataFrame, limit: int = CLICK_LIMIT, period: Duration | None = "1 day"
) -> DataFrame:
    """Return one warning per user, ad and period with more than ``limit`` clicks: ``(user_id, ad_id, ts, msg)``."""
    return to_blacklist_entries(
        Quota(QUOTA_KEYS, limit, period).warned(filter_attributable_clicks(clicks)),
        limit,
    )


def clicks_by_province(
    clicks: DataFrame,
    limit: int = CLICK_LIMIT,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
) -> DataFrame:
    """Count accepted clicks per sliding window and province: ``(window_end, province, cnt)``."""
    return window_count(accepted_clicks(clicks, limit), ["province"], size, slide).drop(
        "window_start"
    )


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count all clicks per user, ad and day: ``(user_id, ad_id, day, clicks)``."""
    return (
        filter_attributable_clicks(clicks)
        .groupBy(*QUOTA_KEYS, utc_day(col("ts")).alias("day"))
        .agg(count("*").alias("clicks"))
    )


def find_quota_violators(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Return the distinct ``(user_id, ad_id)`` pairs that exceeded the quota on any day."""
    return (
        daily_clicks(clicks)
        .filter(col("clicks") > limit)
        .select(*QUOTA_KEYS)
        .distinct()
    )


def fraud_impact(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Summarize the quota's impact: ``(day, ad_id, accepted, dropped, users, offenders, dropped_share)``."""
    accepted_count = least("clicks", lit(limit))
    return (
        daily_clicks(clicks)
        .groupBy("day", "ad_id")
        .agg(
            F.sum(accepted_count).alias("accepted"),
            F.sum(col("clicks") - accepted_count).alias("dropped"),
            count("*").alias("users"),
            count_if(col("clicks") > limit).alias("offenders"),
        )
        .withColumn(
            "dropped_share", col("dropped") / (col("accepted") + col("dropped"))
        )
    )


def geo_rollup(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Roll up daily accepted clicks and distinct users: ``(day, level, province, city, accepted, users)``.

    ``level`` is ``city``, ``province`` or ``all``, which distinguishes subtotals from null locations.
    """
    level = (
        when(grouping("province") == 1, "all")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    group_cols = ["day", "province", "city"]
    return (
        accepted_clicks(clicks, limit)
        .withColumn("day", utc_day(col("ts")))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("accepted"),
            count_distinct("user_id").alias("users"),
        )
        .select("day", "level", "province", "city", "accepted", "users")
    )


def purchase_attribution(
    clicks: DataFrame,
    behaviors: DataFrame,
    limit: int = CLICK_LIMIT,
    within: Duration = "24 hours",
) -> DataFrame:
    """Join purchases to the buyer's last accepted click: ``(buy_seq, user_id, item_id, buy_ts, ad_id, click_ts)``."""
    purchases = behaviors.filter(is_behavior(BUY) & known("user_id", "ts")).select(
        "seq", "user_id", "item_id", "ts"
    )
    accepted = accepted_clicks(clicks.select("seq", *QUOTA_KEYS, "ts"), limit)
    return as_of_join(purchases, accepted, ["user_id"], within).selectExpr(
        "seq AS buy_seq",
        "user_id",
        "item_id",
        "ts AS buy_ts",
        "latest.ad_id",
        "latest.ts AS click_ts",
    )
