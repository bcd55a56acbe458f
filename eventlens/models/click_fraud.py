"""Early detection of click fraud, before the daily quota is exceeded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, collect_set, lit, log1p, size

from eventlens.analytics.ads import (
    CLICK_LIMIT,
    QUOTA_KEYS,
    accepted_clicks,
    daily_clicks,
)
from eventlens.functions.time import period_end, seconds_between, utc_day, utc_time
from eventlens.models.classifier import train_and_score
from eventlens.operators.skew import skew_aware_join
from eventlens.session import checkpoint


def early_warning(
    clicks: DataFrame, cutoff: str, first_n: int = 5, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Predict the probability that a user exceeds an ad's daily quota from their first ``first_n`` clicks on it.

    Returns ``(user_id, ad_id, day, score, over_quota)`` for the day of ``cutoff`` and later. A score
    depends only on those first clicks (their rate, their provinces and the time left in the day) and on
    the days before the cutoff; ``over_quota`` is the ground-truth label, for evaluation.
    """
    sample_keys = [*QUOTA_KEYS, "day"]
    initial_click_stats = (
        accepted_clicks(clicks, first_n)
        .groupBy(*QUOTA_KEYS, utc_day(col("ts")).alias("day"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            size(collect_set("province")).alias("provinces"),
        )
    )
    totals = daily_clicks(clicks).filter(col("clicks") >= first_n)
    samples = checkpoint(
        totals.join(initial_click_stats, sample_keys).withColumn(
            "over_quota", col("clicks") > limit
        )
    )

    is_train = col("day") < utc_day(utc_time(cutoff))
    earlier_days = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    violation_history = (
        samples.groupBy("user_id", "day")
        .agg(bool_or(is_train & col("over_quota")).alias("offended"))
        .select(
            "user_id",
            "day",
            coalesce(F.max("offended").over(earlier_days), lit(False)).alias(
                "offended_before"
            ),
        )
    )
    enriched = skew_aware_join(
        samples, violation_history, ["user_id", "day"], row_id="ad_id"
    )

    last_ts = col("last_ts")
    elapsed_s = seconds_between(col("first_ts"), last_ts)
    remaining_s = seconds_between(last_ts, period_end(last_ts, "1 day"))
    can_reach_limit = elapsed_s * (limit + 1 - first_n) < remaining_s * (first_n - 1)
    flags = [can_reach_limit, col("provinces") > 1, col("offended_before")]
    features = [log1p(elapsed_s), *[flag.cast("double") for flag in flags]]
    scored = train_and_score(
        enriched.filter(is_train), enriched.filter(~is_train), features, "over_quota"
    )
    return scored.select(*sample_keys, "score", "over_quota")
