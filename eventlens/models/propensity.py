"""Purchase propensity model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log1p, when

from eventlens.analytics.behaviors import ALL_BEHAVIORS, BUY, is_behavior
from eventlens.functions.nulls import known
from eventlens.functions.time import (
    Duration,
    interval,
    to_micros,
    micros_between,
    utc_time,
)
from eventlens.models.classifier import train_and_score


def purchase_propensity(
    behaviors: DataFrame,
    cutoff: str,
    horizon: Duration = "48 hours",
    half_life: Duration = "4 days",
) -> DataFrame:
    """Predict each known user's purchase probability within ``horizon`` from ``cutoff``: ``(user_id, score, bought)``.

    The model is trained on a snapshot from one horizon earlier, so no data from the cutoff onwards
    leaks into a score; ``bought`` is the ground-truth label, for evaluation. The features are the user's
    exponentially decayed counts of each behavior, in which an event's weight halves every ``half_life``.
    """
    events = behaviors.filter(known("user_id", "ts") & is_behavior(*ALL_BEHAVIORS))

    def build_snapshot(as_of: Column) -> DataFrame:
        is_past = col("ts") < as_of
        weight = F.pow(0.5, micros_between(col("ts"), as_of) / to_micros(half_life))
        return (
            events.filter(col("ts") < as_of + interval(horizon))
            .groupBy("user_id")
            .agg(
                *[
                    F.sum(when(is_past & is_behavior(code), weight).otherwise(0)).alias(
                        code
                    )
                    for code in ALL_BEHAVIORS
                ],
                bool_or(is_past).alias("known"),
                bool_or(~is_past & is_behavior(BUY)).alias("bought"),
            )
            .filter("known")
        )

    cutoff_ts = utc_time(cutoff)
    features = [log1p(code) for code in ALL_BEHAVIORS]
    scored = train_and_score(
        build_snapshot(cutoff_ts - interval(horizon)),
        build_snapshot(cutoff_ts),
        features,
        "bought",
    )
    return scored.select("user_id", "score", "bought")
