"""Boundary tests for click quotas, login patterns and order deadlines."""

import pytest
from pyspark.sql.functions import col

from eventlens.analytics import ads, logins, orders
from eventlens.jobs.ads import route_clicks
from eventlens.operators.patterns import match_consecutive, followed_by
from tests.helpers import assert_rows, at, create_df, settings

pytestmark = pytest.mark.usefixtures("whole_or_split_keys")


def clicks(spark, *events):
    return create_df(
        spark,
        [
            (seq, user, ad, "north", "port", at(time))
            for seq, (user, ad, time) in enumerate(events)
        ],
        "ad_clicks",
    )


def make_login_attempts(spark, **times_by_user):
    """Build login events from per-user time offsets in seconds. A negative value marks a successful login."""
    events = [
        (int(user[1:]), time) for user, times in times_by_user.items() for time in times
    ]
    rows = [
        (seq, user, None, "success" if time < 0 else "fail", at(abs(time)))
        for seq, (user, time) in enumerate(events)
    ]
    return create_df(spark, rows, "login_events")


def order_events(spark, *events):
    return create_df(
        spark,
        [
            (seq, order, event_type, None, at(time))
            for seq, (order, event_type, time) in enumerate(events)
        ],
        "order_events",
    )


def test_only_first_click_over_limit_triggers_warning(spark):
    df = clicks(
        spark,
        *[(count, 1, time) for count in (50, 51, 52) for time in range(count)],
        (52, 2, 60),
        (52, 1, 86_400),
    )
    assert_rows(ads.click_blacklist(df).drop("msg"), [(51, 1, at(50)), (52, 1, at(50))])
    assert_rows(
        ads.add_quota_status(df).groupBy("status").count(),
        [("accepted", 152), ("warned", 2), ("blocked", 1)],
    )


def test_accepts_earliest_clicks_when_limit_exceeds_window_group_limit_threshold(spark):
    df = clicks(spark, *[(1, 1, 30 - time) for time in range(30)])
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert_rows(ads.accepted_clicks(df, limit=8).select("seq"), zip(range(22, 30)))


def test_route_clicks_partitions_output_by_status(spark, tmp_path):
    route_clicks(
        clicks(spark, *[(1, 1, day * 86_400) for day in range(6)]),
        str(tmp_path / "out"),
        limit=2,
        period=None,
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "status=accepted")).select("n"),
        [(1,), (2,)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "status=warned")).select("n"), [(3,)]
    )


def test_bursts_are_strictly_consecutive_use_exclusive_time_bound_and_can_overlap(
    spark,
):
    df = make_login_attempts(spark, u1=[1, 2, 3], u2=[1, 1, 2, 2], u3=[1, 1, -1, 1])
    assert_rows(
        logins.failure_bursts(df).drop("msg"),
        [(2, at(1), at(2), 5), (2, at(1), at(2), 6)],
    )
    assert logins.failure_bursts(df, n=1).count() == 10


def test_bursts_form_one_episode_only_if_they_share_an_event(spark):
    episodes = logins.attack_episodes(
        make_login_attempts(spark, u1=[1, 1, 2, 3, 3], u2=[1, 1, 1, 3, 3, 3])
    )
    expected = [
        (0, 1, at(1), at(3), 5, 2, 0),
        (5, 2, at(1), at(1), 3, 1, 0),
        (8, 2, at(3), at(3), 3, 1, 0),
    ]
    assert_rows(episodes, expected)


def test_match_consecutive_accepts_custom_stages(spark):
    df = create_df(
        spark,
        [
            ("k", at(seq), seq, value)
            for seq, value in enumerate([1, 9, 1, None, 9, 2, 8])
        ],
        "key STRING, ts TIMESTAMP_NTZ, seq INT, value INT",
    )
    matches = match_consecutive(
        df, ["key"], {"low": col("value") < 5, "high": col("value") > 5}
    )
    assert_rows(
        matches.select("key", "low.value", "high.seq"), [("k", 1, 1), ("k", 2, 6)]
    )


def test_followed_by_excludes_self_matches(spark):
    df = order_events(spark, *[(1, "pay", time) for time in (0, 0, 4, 20)])
    result = followed_by(
        df,
        ["order_id"],
        orders.is_event_type("pay"),
        orders.is_event_type("pay"),
        "10 seconds",
    )
    assert_rows(
        result.select("seq", "followed_ts"),
        [(0, at(0)), (1, at(4)), (2, None), (3, None)],
    )


def test_payment_window_includes_creation_time_and_excludes_deadline(spark):
    payments = [
        (1, "pay", 0),
        (2, "pay", 899),
        (3, "pay", 900),
        (4, "pay", -1),
        (6, "pay", 0),
        (6, "pay", 1),
    ]
    df = order_events(
        spark, *payments, *[(order, "create", 0) for order in (1, 2, 3, 4, 5, 5)]
    )
    timed_out = [(order, "timeout") for order in (3, 4, 5, 5)]
    assert_rows(
        orders.order_timeouts(df).select("order_id", "status"),
        [(1, "paid"), (2, "paid"), *timed_out],
    )
    expected_statuses = [
        "paid",
        "paid",
        "paid_late",
        "pay_before_create",
        "timeout",
        "pay_without_create",
    ]
    assert_rows(
        orders.order_lifecycle(df).select("order_id", "status"),
        enumerate(expected_statuses, 1),
    )


def test_create_and_pay_events_are_unmatched_beyond_grace_period(spark):
    payments = [(1, "pay", -300), (2, "pay", -301), (3, "pay", 1200), (4, "pay", 1201)]
    df = order_events(
        spark, *payments, *[(order, "create", 0) for order in range(1, 5)]
    )
    unmatched = [
        (order, status)
        for order in (2, 4)
        for status in ("timeout", "pay_without_create")
    ]
    result = orders.order_lifecycle(df, grace="5 minutes").select("order_id", "status")
    assert_rows(result, [(1, "pay_before_create"), (3, "paid_late"), *unmatched])
