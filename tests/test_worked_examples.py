"""Small test cases with hand-computed expected results, covering each query's boundary conditions.

All users, IP addresses and transactions are synthetic. Each row's ``seq`` is its 1-based position in the input.
"""

from datetime import date

import pytest

from eventlens.analytics.marketing import OPTED_OUT_DEVICE_ID
from eventlens.plans.catalog import PLANS
from tests.awkward import write_tables
from tests.helpers import MONTH_LATER, assert_rows, at, epoch

pytestmark = pytest.mark.background

HOUR, DAY = 3600, 86_400
TODAY = date(2025, 3, 10)
TOMORROW = date(2025, 3, 11)


def make_archive_rows(*rows: tuple) -> list[tuple]:
    """Build typed event rows from tuples whose last field is the event time offset in seconds."""
    return [
        (seq, *row[:-1], None if row[-1] is None else at(row[-1]))
        for seq, row in enumerate(rows, 1)
    ]


def feed(*rows: tuple) -> list[tuple]:
    """Build raw CSV line records from tuples whose last field is the event time offset in seconds."""
    return [
        (seq, MONTH_LATER, ",".join(map(str, (*row[:-1], epoch(row[-1])))))
        for seq, row in enumerate(rows, 1)
    ]


def clicks(
    count: int, user: int, ad: int = 9, seconds: int = 0, province: str = "north"
) -> list[tuple]:
    return [(user, ad, province, "port", seconds)] * count


def make_behavior_event(
    user: int | None, behavior: str, seconds: int, item: int = 5, category: int = 1
) -> tuple:
    return user, item, category, behavior, seconds


def make_failed_logins(user: int, *times: int, ip: str = "192.0.2.1") -> list[tuple]:
    return [(user, ip, "fail", seconds) for seconds in times]


def run(spark, data_dir, plan_name: str, **tables: list[tuple]):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    return PLANS[plan_name].run(spark, str(write_tables(data_dir, tables)))


# Ads


def test_ad_fraud_impact(spark, tmp_path):
    rows = make_archive_rows(
        *clicks(53, 1),
        *clicks(50, 2),
        *clicks(1, 3),
        *clicks(1, 1, seconds=DAY),
        *clicks(1, None),
    )
    expected = [(TODAY, 9, 101, 3, 3, 1, 3 / 104), (TOMORROW, 9, 1, 0, 1, 0, 0.0)]
    assert_rows(run(spark, tmp_path, "ad_fraud_impact", ad_clicks=rows), expected)


def test_ad_geo_rollup(spark, tmp_path):
    rows = make_archive_rows(
        *clicks(49, 1),
        *clicks(1, 1, province=None),
        *clicks(1, 1, province="south"),
        *clicks(1, 2),
    )
    expected = [
        (TODAY, "city", "north", "port", 50, 2),
        (TODAY, "city", None, "port", 1, 1),
        (TODAY, "province", "north", None, 50, 2),
        (TODAY, "province", None, None, 1, 1),
        (TODAY, "all", None, None, 51, 2),
    ]
    assert_rows(run(spark, tmp_path, "ad_geo_rollup", ad_clicks=rows), expected)


def test_ad_purchase_attribution(spark, tmp_path):
    click_rows = make_archive_rows(
        *clicks(50, 1, ad=7), *clicks(1, 1, ad=8), *clicks(1, 1, ad=7, seconds=10)
    )
    behavior_rows = make_archive_rows(
        make_behavior_event(1, "buy", 0),
        make_behavior_event(1, "buy", DAY - 1),
        make_behavior_event(1, "buy", DAY),
        make_behavior_event(2, "buy", 5),
        make_behavior_event(1, "pv", 5),
    )
    expected = [
        (1, 1, 5, at(0), 8, at(0)),
        (2, 1, 5, at(DAY - 1), 8, at(0)),
        (3, 1, 5, at(DAY), None, None),
        (4, 2, 5, at(5), None, None),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "ad_purchase_attribution",
            ad_clicks=click_rows,
            behavior_events=behavior_rows,
        ),
        expected,
    )


def test_quota_handover_with_49_50_and_51_archived_clicks(spark, tmp_path):
    archived_clicks = make_archive_rows(
        *clicks(49, 1),
        *clicks(50, 2),
        *clicks(51, 3),
        *clicks(49, 4),
        *clicks(51, 5, seconds=-1),
    )
    stream_lines = feed(
        *clicks(1, 1), *clicks(1, 2), *clicks(1, 3), *clicks(3, 4), *clicks(1, 5)
    )
    expected = [
        (1, 9, TODAY, 49, 1, 0, False),
        (2, 9, TODAY, 50, 0, 1, True),
        (3, 9, TODAY, 51, 0, 1, False),
        (4, 9, TODAY, 49, 1, 2, True),
        (5, 9, TODAY, 0, 1, 0, False),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "ad_quota_handover_stream",
            ad_clicks=archived_clicks,
            ad_click_lines=stream_lines,
        ),
        expected,
    )


def test_click_arriving_after_midnight_uses_next_day_quota(spark, tmp_path):
    lines = [
        (seq, at(DAY - 1 if seq < 53 else DAY), line)
        for seq, _, line in feed(*clicks(53, 1, seconds=DAY - 5))
    ]
    result = run(
        spark, tmp_path, "ad_quota_arrival_clock_stream", ad_click_lines=lines
    ).filter("seq >= 50")
    expected = [
        (TODAY, 50, "accepted"),
        (TODAY, 51, "warned"),
        (TODAY, 52, "blocked"),
        (TOMORROW, 1, "accepted"),
    ]
    assert_rows(result, [(seq, 1, 9, *row) for seq, row in enumerate(expected, 50)])


def test_known_offender_filter(spark, tmp_path):
    archived_clicks = make_archive_rows(
        *clicks(51, 1, seconds=-DAY),
        *clicks(50, 2, seconds=-DAY),
        *clicks(1, 2, seconds=-DAY - 1),
    )
    stream_lines = feed(
        *clicks(2, 1),
        *clicks(1, 1, ad=8),
        *clicks(1, 2),
        *clicks(1, 1, seconds=HOUR, province=""),
    )
    result = run(
        spark,
        tmp_path,
        "known_offender_filter_stream",
        ad_clicks=archived_clicks,
        ad_click_lines=stream_lines,
    )
    assert_rows(result, [(at(HOUR), "north", 2, 2), (at(2 * HOUR), None, 0, 1)])


# Items


def test_hot_items_by_category(spark, tmp_path):
    viewers_by_item = {10: [1] * 5, 11: [1, 2], 12: [1, 2, 2], 13: [3] * 5}
    rows = [
        make_behavior_event(user, "pv", 0, item)
        for item, users in viewers_by_item.items()
        for user in users
    ]
    result = run(
        spark,
        tmp_path,
        "hot_items_by_category",
        behavior_events=make_archive_rows(
            *rows, make_behavior_event(1, "pv", 0, 13, 2)
        ),
    )
    expected = [(1, 1, 12, 2, 3), (1, 2, 11, 2, 2), (1, 3, 10, 1, 5), (2, 1, 13, 1, 1)]
    assert_rows(result, [(TODAY, *row) for row in expected])


def test_rising_items(spark, tmp_path):
    hourly_views = {10: [2, 3, 0, 1], 11: [1, 1, 0, 0], 12: [0, 2, 0, 0]}
    rows = [
        make_behavior_event(1, "pv", hour * HOUR, item)
        for item in hourly_views
        for hour, views in enumerate(hourly_views[item])
        for _ in range(views)
    ]
    expected = [
        (1, 1, 10, 2, 0, 2),
        (1, 2, 11, 1, 0, 1),
        (2, 1, 12, 2, 0, 2),
        (2, 2, 10, 3, 2, 1),
        (4, 1, 10, 1, 0, 1),
    ]
    result = run(
        spark, tmp_path, "rising_items", behavior_events=make_archive_rows(*rows)
    )
    assert_rows(result, [(at(hour * HOUR), *row) for hour, *row in expected])


def test_items_viewed_next(spark, tmp_path):
    next_view_by_user = {
        1: (11, 1800),
        2: (11, 5),
        3: (12, 5),
        4: (13, 5),
        5: (14, 5),
        6: (14, 1801),
        7: (10, 5),
    }
    rows = [make_behavior_event(user, "pv", 0, 10) for user in next_view_by_user] + [
        make_behavior_event(2, "cart", 1, 99)
    ]
    rows += [
        make_behavior_event(user, "pv", seconds, item)
        for user, (item, seconds) in next_view_by_user.items()
    ]
    result = run(
        spark, tmp_path, "items_viewed_next", behavior_events=make_archive_rows(*rows)
    )
    assert_rows(result, [(10, 1, 11, 2, 0.4), (10, 2, 12, 1, 0.2), (10, 3, 13, 1, 0.2)])


def test_purchase_funnel(spark, tmp_path):
    rows = make_archive_rows(
        *(make_behavior_event(1, behavior, 0) for behavior in ("buy", "fav", "pv")),
        *(
            make_behavior_event(2, behavior, seconds)
            for seconds, behavior in enumerate(["pv", "buy", "cart"])
        ),
        *(
            make_behavior_event(3, behavior, seconds)
            for seconds, behavior in enumerate(["cart", "pv", "buy"])
        ),
        make_behavior_event(4, "pv", 0),
        make_behavior_event(5, "buy", 0, category=2),
    )
    assert_rows(
        run(spark, tmp_path, "purchase_funnel", behavior_events=rows),
        [(1, 4, 2, 1, 0.25)],
    )


def test_cart_abandonment(spark, tmp_path):
    rows = make_archive_rows(
        make_behavior_event(1, "cart", 0),
        make_behavior_event(1, "cart", 1),
        make_behavior_event(1, "buy", DAY),
        make_behavior_event(2, "buy", 7),
        make_behavior_event(2, "cart", 7),
    )
    expected = [
        (1, 1, 5, "abandoned", at(0), None, at(DAY)),
        (2, 1, 5, "bought", at(1), at(DAY), at(DAY + 1)),
        (5, 2, 5, "bought", at(7), at(7), at(DAY + 7)),
    ]
    assert_rows(
        run(spark, tmp_path, "cart_abandonment", behavior_events=rows), expected
    )


def test_view_cart_buy_runs(spark, tmp_path):
    def make_funnel_events(user: int, bought_at: int, item: int = 5) -> list[tuple]:
        return [
            make_behavior_event(user, "pv", 0),
            make_behavior_event(user, "cart", 1),
            make_behavior_event(user, "buy", bought_at, item),
        ]

    rows = make_archive_rows(
        *make_funnel_events(1, 899),
        *make_funnel_events(2, 900),
        *make_funnel_events(3, 9, item=6),
        *make_funnel_events(4, 9),
        make_behavior_event(4, None, 2),
    )
    assert_rows(
        run(spark, tmp_path, "view_cart_buy_runs", behavior_events=rows),
        [(3, 1, 5, at(0), at(1), at(899))],
    )


# Traffic


def test_hourly_traffic_overview(spark, tmp_path):
    first_hour_events = [
        make_behavior_event(1, "pv", 0),
        make_behavior_event(1, "pv", HOUR - 1),
        make_behavior_event(None, "pv", 0),
        make_behavior_event(2, "cart", 0),
        make_behavior_event(2, "PV", 0),
    ]
    second_hour_events = [
        make_behavior_event(1, "pv", HOUR),
        make_behavior_event(2, "pv", HOUR),
        make_behavior_event(3, "buy", HOUR),
        make_behavior_event(3, "buy", HOUR),
        make_behavior_event(3, "fav", HOUR),
    ]
    result = run(
        spark,
        tmp_path,
        "hourly_traffic_overview",
        behavior_events=make_archive_rows(*first_hour_events, *second_hour_events),
    )
    assert_rows(
        result, [(at(HOUR), 3, 1, 0, 0, 1, 1, 0), (at(2 * HOUR), 2, 0, 1, 2, 2, 1, 1)]
    )


def test_visitor_retention(spark, tmp_path):
    rows = make_archive_rows(
        make_behavior_event(1, "pv", 0),
        make_behavior_event(2, "pv", DAY - 1),
        make_behavior_event(2, "pv", 2 * DAY),
        make_behavior_event(1, "buy", DAY),
        make_behavior_event(3, "pv", DAY),
    )
    expected = [(TODAY, 0, 2, 2, 1.0), (TODAY, 2, 1, 2, 0.5), (TOMORROW, 0, 1, 1, 1.0)]
    assert_rows(
        run(spark, tmp_path, "visitor_retention", behavior_events=rows), expected
    )


def test_visitor_bitmap_sizing(spark, tmp_path):
    # "0" hashes to 48, and "22" to 50 * 61 + 50 = 3100, which is 28 modulo 1024. "139" and "45" collide:
    # their hashes, 49 * 3721 + 51 * 61 + 57 = 185497 and 52 * 61 + 53 = 3225, are both 153 modulo 1024.
    rows = make_archive_rows(
        *(make_behavior_event(user, "pv", 0) for user in (0, 22, 139, 45))
    )
    expected = [
        (1024, 4, 3, 0.25),
        *((1 << power, 4, 4, 0.0) for power in (20, 27, 29)),
    ]
    result = run(spark, tmp_path, "visitor_bitmap_sizing", behavior_events=rows)
    assert_rows(result, [(at(HOUR), *row) for row in expected])


def test_running_unique_visitors(spark, tmp_path):
    rows = make_archive_rows(
        make_behavior_event(1, "pv", 5),
        make_behavior_event(2, "pv", 0),
        make_behavior_event(2, "pv", 5),
        make_behavior_event(3, "pv", 5),
        make_behavior_event(1, "pv", HOUR),
    )
    result = run(spark, tmp_path, "running_unique_visitors", behavior_events=rows)
    assert_rows(result.select("seq", "uv"), [(2, 1), (1, 2), (3, 2), (4, 3), (5, 1)])


def test_gap_of_exactly_thirty_minutes_extends_session(spark, tmp_path):
    lines = feed(
        make_behavior_event(1, "pv", 0),
        make_behavior_event(1, "buy", 3600),
        make_behavior_event(1, "pv", 5401),
        make_behavior_event(1, "cart", 1800),
        make_behavior_event(2, "pv", 1),
    )
    expected = [
        (1, at(0), at(3600), 3, 1, 1),
        (1, at(5401), at(5401), 1, 1, 0),
        (2, at(1), at(1), 1, 1, 0),
    ]
    assert_rows(
        run(spark, tmp_path, "visitor_sessions_stream", behavior_lines=lines), expected
    )


def test_busiest_addresses(spark, tmp_path):
    requests = [
        (9, "/a", 0),
        (9, "/a", 1),
        (9, "/b", 599),
        *((host, "/", 5) for host in (10, 2, 3, 4, 5)),
        (9, "/", 600),
    ]
    lines = [
        (
            seq,
            MONTH_LATER,
            f"192.0.2.{host} - - {at(seconds + HOUR):%d/%m/%Y:%H:%M:%S} +0100 GET {url}",
        )
        for seq, (host, url, seconds) in enumerate(requests)
    ]
    expected = [
        (at(600), 1, "192.0.2.9", 3, 2, 3 / 8),
        (at(1200), 1, "192.0.2.9", 1, 1, 1.0),
    ]
    expected += [
        (at(600), rank, f"192.0.2.{host}", 1, 1, 1 / 8)
        for rank, host in enumerate([10, 2, 3, 4], 2)
    ]
    assert_rows(run(spark, tmp_path, "busiest_addresses", access_lines=lines), expected)


CAMPAIGN_EVENTS = [
    *[
        ("a", "CLICK", "store", 5),
        ("a", "CLICK", "mail", 5),
        ("a", "CLICK", "mail", 5),
        ("a", "INSTALL", "store", 5),
    ],
    *[
        ("a", "UNINSTALL", "store", 5),
        ("b", "UNINSTALL", None, 1),
        ("b", "INSTALL", None, 2),
    ],
    *[
        ("b", "CLICK", "store", 3),
        ("c", "DOWNLOAD", "mail", 1),
        ("c", "INSTALL", "mail", -1),
    ],
    (OPTED_OUT_DEVICE_ID, "INSTALL", "mail", 1),
]


def test_marketing_channel_funnel(spark, tmp_path):
    expected = [
        ("store", 2, 0, 1, 1, 0.5, 1.0),
        ("mail", 1, 1, 0, 0, 0.0, None),
        (None, 0, 0, 1, 1, None, 1.0),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "marketing_channel_funnel",
            marketing_events=CAMPAIGN_EVENTS,
        ),
        expected,
    )


def test_install_attribution(spark, tmp_path):
    expected = [("a", 5, "mail", 5, True), ("b", 2, None, None, False)]
    assert_rows(
        run(spark, tmp_path, "install_attribution", marketing_events=CAMPAIGN_EVENTS),
        expected,
    )


# Logins


def test_account_takeovers(spark, tmp_path):
    def make_takeover_logins(user: int, success_at: int) -> list[tuple]:
        return [
            *make_failed_logins(user, 0, 1, 2),
            (user, "192.0.2.7", "success", success_at),
        ]

    logins = make_archive_rows(
        *make_takeover_logins(1, 59),
        *make_takeover_logins(2, 60),
        *make_takeover_logins(3, 9),
        (3, "192.0.2.7", "success", -5),
    )
    purchases = make_archive_rows(
        *(
            make_behavior_event(1, "buy", seconds)
            for seconds in (58, 59, DAY + 58, DAY + 59)
        )
    )
    expected = [
        (4, 1, "192.0.2.7", at(0), at(59), True, 2),
        (12, 3, "192.0.2.7", at(0), at(9), False, 0),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "account_takeovers",
            login_events=logins,
            behavior_events=purchases,
        ),
        expected,
    )


def test_password_spraying(spark, tmp_path):
    rows = make_archive_rows(
        *make_failed_logins(1, 0, 1),
        *make_failed_logins(2, 9),
        *make_failed_logins(3, 9),
        *make_failed_logins(4, 9),
        *make_failed_logins(5, 480),
        *make_failed_logins(6, 9, ip="::1"),
    )
    expected = [(at(540), "192.0.2.1", 5, 6), (at(600), "192.0.2.1", 5, 6)]
    assert_rows(run(spark, tmp_path, "password_spraying", login_events=rows), expected)


def test_risky_users(spark, tmp_path):
    logins = make_archive_rows(
        *make_failed_logins(1, 10, 10, 11, 11), *make_failed_logins(2, 0, 1, 2)
    )
    click_rows = make_archive_rows(
        *clicks(60, 1, seconds=5), *clicks(50, 2), *clicks(51, 3, seconds=7)
    )
    result = run(
        spark, tmp_path, "risky_users", login_events=logins, ad_clicks=click_rows
    )
    assert_rows(result, [(1, 2, 1, at(11)), (3, 0, 1, at(7))])


def test_login_attack_rings(spark, tmp_path):
    user_ip_edges = [(3, "x"), (2, "x"), (2, "y"), (7, "y"), (7, "z"), (9, "w")]
    rows = make_archive_rows(
        *((user, ip, "fail", None) for user, ip in user_ip_edges),
        (9, "z", "success", 0),
    )
    expected = [(2, 2, 3, 3), (3, 2, 3, 3), (7, 2, 3, 3), (9, 9, 1, 1)]
    assert_rows(run(spark, tmp_path, "login_attack_rings", login_events=rows), expected)


def test_login_delayed_three_seconds_or_more_is_late(spark, tmp_path):
    result = run(
        spark,
        tmp_path,
        "late_logins_stream",
        login_lines=feed(
            *make_failed_logins(1, 10, 8, 7), *make_failed_logins(2, 20, 7)
        ),
    )
    assert_rows(result, [(3, 1, "fail", at(7), 3), (5, 2, "fail", at(7), 13)])


def test_login_alert_throttle_expires_at_exactly_five_minutes(spark, tmp_path):
    lines = feed(
        *make_failed_logins(1, *[0] * 4, *[299] * 2, *[300] * 2),
        *make_failed_logins(2, *[0] * 3, *[299] * 3),
    )
    expected = [(1, at(0), 1), (1, at(300), 1), (2, at(0), 1)]
    assert_rows(
        run(spark, tmp_path, "throttled_login_alerts_stream", login_lines=lines),
        expected,
    )


# Orders


def make_order_events(*create_pay_times: tuple[int | None, int | None]) -> list[tuple]:
    events = [
        (order_id, event_type, "", seconds)
        for order_id, times in enumerate(create_pay_times)
        for event_type, seconds in zip(["create", "pay"], times)
    ]
    return make_archive_rows(*events)


def test_order_payment_summary(spark, tmp_path):
    rows = make_order_events(
        (0, 0), (0, 899), (0, 900), (5, 4), (HOUR, None), (None, 0)
    )
    expected = [(at(HOUR), 4, 2, 1, 1, 0, 449.5), (at(2 * HOUR), 1, 0, 0, 0, 1, None)]
    assert_rows(
        run(spark, tmp_path, "order_payment_summary", order_events=rows), expected
    )


def test_open_orders_backlog(spark, tmp_path):
    rows = make_order_events((0, None), (1, 120), (60, 60), (None, 0))
    expected = [(at(minute * 60), 2 if minute == 1 else 1) for minute in range(15)]
    assert_rows(
        run(spark, tmp_path, "open_orders_backlog", order_events=rows), expected
    )


def test_order_settlement(spark, tmp_path):
    payments = [
        (1, "a", 5),
        (1, "a", 3),
        (2, "a", 0),
        (2, "b", 0),
        (3, "C", 0),
        (4, "", 0),
    ]
    orders = make_archive_rows(
        *((order_id, "pay", tx_id, seconds) for order_id, tx_id, seconds in payments),
        (3, "modify", "b", 0),
    )
    receipts = make_archive_rows(
        ("a", "card", 0),
        ("a", "card", 1),
        ("b", "card", None),
        ("c", "card", 0),
        ("", "card", 0),
    )
    expected = [
        (3, 1, 1, "settled"),
        (0, 2, 2, "overpaid"),
        (0, 1, 0, "unsettled"),
        (0, 0, 0, "unsettled"),
    ]
    result = run(
        spark,
        tmp_path,
        "order_settlement",
        order_events=orders,
        receipt_events=receipts,
    )
    assert_rows(
        result,
        [
            (order_id, at(seconds), *row)
            for order_id, (seconds, *row) in enumerate(expected, 1)
        ],
    )


def test_pay_channel_receipt_summary(spark, tmp_path):
    orders = make_archive_rows((1, "modify", "a", 10), (1, "pay", "a", 100))
    receipts = make_archive_rows(
        ("a", "card", 5), ("a", "card", 16), ("a", "card", 70), ("b", None, 10)
    )
    result = run(
        spark,
        tmp_path,
        "pay_channel_receipt_summary",
        order_events=orders,
        receipt_events=receipts,
    )
    assert_rows(
        result, [(TODAY, "card", 3, 1, 2, 0, 30), (TODAY, None, 1, 0, 0, 1, None)]
    )


def test_transaction_timeline(spark, tmp_path):
    orders = make_archive_rows((1, "create", "", 0), (1, "pay", "a", 5))
    receipts = make_archive_rows(("a", "card", 5), ("a", "bank", 4), ("", "card", 0))
    expected = [
        ("a", 1, "receipt", 2, at(4), None, None, "bank"),
        ("a", 2, "order", 2, at(5), 1, "pay", None),
        ("a", 3, "receipt", 1, at(5), None, None, "card"),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "transaction_timeline",
            order_events=orders,
            receipt_events=receipts,
        ),
        expected,
    )


def test_order_state_upsert(spark, tmp_path):
    lines = feed(
        (1, "create", "", 5),
        (1, "pay", "a", 9),
        (1, "", "", 9),
        (1, "create", "", 2),
        (2, "cancel", "", 0),
    )
    expected = [(1, at(2), at(9), None, at(9), 4), (2, None, None, "cancel", at(0), 1)]
    assert_rows(
        run(spark, tmp_path, "order_state_upsert_stream", order_lines=lines), expected
    )


def test_order_events_are_deduplicated_by_parsed_values(spark, tmp_path):
    lines = feed(
        (1, "create", "", 0),
        ("001", " create", " ", 0),
        (1, "Create", "", 0),
        (1, "create", "", 1),
    )
    expected = [
        (1, "create", None, at(0)),
        (1, "Create", None, at(0)),
        (1, "create", None, at(1)),
    ]
    assert_rows(
        run(spark, tmp_path, "deduplicated_orders_stream", order_lines=lines), expected
    )
