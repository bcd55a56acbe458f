"""Per-account anomaly scores for logins."""

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, hour, lit, when

from eventlens.analytics.logins import failed, is_successful_login
from eventlens.functions.nulls import known
from eventlens.operators.timeline import Timeline

_PARTS_OF_DAY = 6


def login_anomaly_scores(
    logins: DataFrame, prior_failure_rate: float = 0.1, smoothing: float = 3.0
) -> DataFrame:
    """Score every login against its account's earlier logins.

    Returns ``(seq, user_id, ip, event_type, ts, address_surprise, hour_surprise, failure_surprise, score)``.
    The score is the sum of the three surprisals, in bits; 0 means no anomaly. Only successful logins update the
    IP address and time-of-day baselines, so an attacker's failed attempts cannot poison them. Each account has a
    prior worth ``smoothing`` logins, under which every address and hour is normal and logins fail at
    ``prior_failure_rate``. Address and hour surprisals are thus 0 on the first login, and can grow as the
    observed history outweighs the prior.
    """
    part_of_day = floor(hour("ts") * _PARTS_OF_DAY / 24)
    attempts = logins.filter(known("user_id", "ts")).withColumn(
        "part_of_day", part_of_day
    )
    conditions_by_keys = {
        ("user_id", "ip"): {"from_address": is_successful_login()},
        ("user_id", "part_of_day"): {"at_hour": is_successful_login()},
        ("user_id",): {"successes": is_successful_login(), "failures": failed()},
    }
    with_counts = attempts
    for keys, conditions in conditions_by_keys.items():
        aggregates = {
            name: (F.sum, condition.cast("int"))
            for name, condition in conditions.items()
        }
        timeline = Timeline.of(attempts, keys).over(with_counts)
        with_counts = timeline.running(inclusive=False, **aggregates).rows.fillna(
            0, list(aggregates)
        )

    def surprisal(count_col: str, prior: float, trials: Column) -> Column:
        """Return the smoothed surprisal, in bits, of an outcome observed ``count_col`` times in ``trials``."""
        return F.log2((trials + smoothing) / (col(count_col) + smoothing * prior))

    successes = col("successes")
    address_score = surprisal("from_address", 1.0, successes)
    hour_score = surprisal("at_hour", 1 / _PARTS_OF_DAY, successes) - log2(
        _PARTS_OF_DAY
    )
    failure_score = surprisal(
        "failures", prior_failure_rate, successes + col("failures")
    )
    surprisals = {
        "address_surprise": when(known("ip"), address_score).otherwise(0.0),
        "hour_surprise": greatest(hour_score, lit(0.0)),
        "failure_surprise": when(failed(), failure_score).otherwise(0.0),
    }
    scored = with_counts.withColumns(surprisals).withColumn(
        "score", expr(" + ".join(surprisals))
    )
    return scored.select(
        "seq", "user_id", "ip", "event_type", "ts", *surprisals, "score"
    )
