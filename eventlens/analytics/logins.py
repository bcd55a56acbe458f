"""Account attack detection over ``(seq, user_id, ip, event_type, ts)`` login events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from eventlens.analytics.ads import click_blacklist
from eventlens.analytics.behaviors import BUY, is_behavior
from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, interval
from eventlens.operators.distinct import sliding_distinct
from eventlens.operators.graphs import connected_components
from eventlens.operators.matching import count_following
from eventlens.operators.patterns import match_consecutive
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import EVENT_ORDER, Timeline
from eventlens.operators.windows import SlidingWindows
from eventlens.session import checkpoint


def failed() -> Column:
    """Check whether a login attempt failed."""
    return col("event_type") == "fail"


def is_successful_login() -> Column:
    """Check whether a login attempt succeeded."""
    return col("event_type") == "success"


def failures(n: int) -> dict[str, Column]:
    """Build the pattern stages ``fail_1`` to ``fail_<n>``."""
    return {f"fail_{i}": failed() for i in range(1, n + 1)}


def failure_bursts(
    logins: DataFrame, n: int = 3, within: Duration = "2 seconds"
) -> DataFrame:
    """Detect ``n`` strictly consecutive failed logins by a user in less than ``within``, from any IP address.

    Bursts can overlap: with the defaults, four rapid failures produce two warnings. The output schema matches
    ``to_burst_warnings``.
    """
    events = _filter_valid_attempts(logins).select("user_id", "event_type", "ts", "seq")
    return to_burst_warnings(
        match_consecutive(events, ["user_id"], failures(n), within), n
    )


def to_burst_warnings(matches: DataFrame, n: int) -> DataFrame:
    """Convert ``failures(n)`` matches to warnings: ``(user_id, first_fail_ts, last_fail_ts, last_seq, msg)``."""
    return matches.select(
        "user_id",
        col("fail_1.ts").alias("first_fail_ts"),
        col(f"fail_{n}.ts").alias("last_fail_ts"),
        col(f"fail_{n}.seq").alias("last_seq"),
        lit(f"{n} failed logins in a row").alias("msg"),
    )


def attack_episodes(
    logins: DataFrame, n: int = 3, within: Duration = "2 seconds"
) -> DataFrame:
    """Merge ``failure_bursts`` that share an event into a single episode.

    Returns ``(first_seq, user_id, first_fail_ts, last_fail_ts, failures, bursts, ips)``.
    """
    offsets = range(1 - n, n)
    fail_ts_cols = {offset: f"_fail_ts_{i}" for i, offset in enumerate(offsets)}
    timeline = Timeline.of(_filter_valid_attempts(logins), ["user_id"]).shifted(
        when(failed(), col("ts")),
        **{name: offset for offset, name in fail_ts_cols.items()},
    )

    def is_burst_start(offset: int) -> Column:
        burst_cols = [fail_ts_cols[offset + step] for step in range(n)]
        return known(*burst_cols) & (
            col(burst_cols[-1]) < col(burst_cols[0]) + interval(within)
        )

    # `_bursts` has one flag per candidate burst: the first ends at the current event and the last starts at it.
    def filter_burst_events(events: DataFrame) -> DataFrame:
        flagged = events.withColumn(
            "_bursts", array(*[is_burst_start(offset) for offset in range(1 - n, 1)])
        )
        return flagged.filter(array_contains("_bursts", True)).drop(
            *fail_ts_cols.values()
        )

    is_episode_start = array_position("_bursts", True) == n
    return (
        timeline.each_row(filter_burst_events)
        .running(_opener=(F.max, when(is_episode_start, struct(*EVENT_ORDER))))
        .rows.groupBy(col("_opener.seq").alias("first_seq"), "user_id")
        .agg(
            F.min("ts").alias("first_fail_ts"),
            F.max("ts").alias("last_fail_ts"),
            count("*").alias("failures"),
            count_if(col("_bursts")[0]).alias("bursts"),
            count_distinct("ip").alias("ips"),
        )
    )


def account_takeovers(
    logins: DataFrame,
    behaviors: DataFrame,
    n: int = 3,
    within: Duration = "60 seconds",
    lookahead: Duration = "24 hours",
) -> DataFrame:
    """Find successful logins directly after ``n`` failures and count the purchases in the ``lookahead`` period.

    ``new_ip`` is true if this is the user's first successful login from that IP address.
    Returns ``(success_seq, user_id, ip, first_fail_ts, success_ts, new_ip, buys_after)``.
    """
    attempts = _filter_valid_attempts(logins)
    matches = match_consecutive(
        attempts, ["user_id"], {**failures(n), "success": is_successful_login()}, within
    )
    suspicious_logins = checkpoint(
        matches.selectExpr(
            "user_id",
            "success.seq",
            "success.ip",
            "success.ts",
            "fail_1.ts AS first_fail_ts",
        )
    )
    first_ip_logins = (
        attempts.filter(is_successful_login() & known("ip"))
        .groupBy("user_id", "ip")
        .agg(F.min(struct(*EVENT_ORDER))["seq"].alias("seq"))
        .select("seq", lit(True).alias("first_use"))
    )
    with_purchase_counts = count_following(
        suspicious_logins,
        behaviors.filter(is_behavior(BUY) & known("ts")),
        ["user_id"],
        lookahead,
    )
    return with_purchase_counts.join(first_ip_logins, "seq", "left").selectExpr(
        "seq AS success_seq",
        "user_id",
        "ip",
        "first_fail_ts",
        "ts AS success_ts",
        "first_use IS NOT NULL AS new_ip",
        "following AS buys_after",
    )


def password_spraying(
    logins: DataFrame,
    min_users: int = 5,
    size: Duration = "10 minutes",
    slide: Duration = "1 minute",
) -> DataFrame:
    """Find IPs failing on at least ``min_users`` accounts per sliding window: ``(window_end, ip, users, failures)``."""
    counts = sliding_distinct(
        logins.filter(failed() & known("ip")),
        "user_id",
        ["ip"],
        SlidingWindows(size, slide),
    )
    suspicious_ips = counts.filter(col("distinct") >= min_users)
    return suspicious_ips.select(
        "window_end", "ip", col("distinct").alias("users"), col("cnt").alias("failures")
    )


def risky_users(logins: DataFrame, clicks: DataFrame) -> DataFrame:
    """Find users with login bursts or click fraud: ``(user_id, login_bursts, click_warnings, last_alert_ts)``."""
    bursts = failure_bursts(logins).selectExpr(
        "user_id", "last_fail_ts AS ts", "true AS is_burst"
    )
    warnings = click_blacklist(clicks).selectExpr("user_id", "ts", "false AS is_burst")
    return (
        bursts.unionByName(warnings)
        .groupBy("user_id")
        .agg(
            count_if("is_burst").alias("login_bursts"),
            count_if(~col("is_burst")).alias("click_warnings"),
            F.max("ts").alias("last_alert_ts"),
        )
    )


def attack_rings(logins: DataFrame) -> DataFrame:
    """Group accounts linked by failed logins from shared IPs: ``(user_id, ring_id, ring_users, ring_ips)``.

    ``ring_id`` is the smallest user id in the ring. Each user of an IP is linked to that IP's smallest
    user id, which yields the same connected components without generating all pairs.
    """
    user_ips = checkpoint(
        logins.filter(failed() & known("user_id", "ip"))
        .select("user_id", "ip")
        .distinct()
    )
    min_user_per_ip = user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = skew_aware_join(
        user_ips, min_user_per_ip, ["ip"], row_id="user_id"
    ).selectExpr("user_id AS a", "anchor AS b")
    members = checkpoint(
        edges.groupBy(col("a").alias("node"))
        .agg(count_if(col("a") == col("b")).alias("anchored_ips"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS user_id", "coalesce(component, node) AS ring_id", "anchored_ips"
        )
    )
    ring_sizes = members.groupBy("ring_id").agg(
        count("*").alias("ring_users"), F.sum("anchored_ips").alias("ring_ips")
    )
    return skew_aware_join(members, ring_sizes, ["ring_id"], row_id="user_id").select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def _filter_valid_attempts(logins: DataFrame) -> DataFrame:
    return logins.filter(known("user_id", "ts"))
