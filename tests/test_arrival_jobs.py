"""Tests for jobs whose results depend on each line's arrival time, and for jobs that write to a store.

All users, addresses and transactions are synthetic. Each step rebuilds its job to simulate a restart.
"""

import random

import pyarrow.parquet as pq
import pytest

from eventlens.functions.hashing import BITMAP_SEED
from eventlens.jobs import items, orders, payments, profiles, traffic
from eventlens.plans.catalog import PLANS
from eventlens.sinks import bitmaps
from eventlens.sources.lines import ParquetFiles
from eventlens.sources.tables import LINE_SCHEMA, table_path
from tests.helpers import (
    Inbox,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    epoch,
    delete_last_commits,
    settings,
)

background = pytest.mark.background
PARTITIONS = "spark.sql.shuffle.partitions"


@background
def test_order_notices_are_emitted_immediately_and_never_retracted(spark, tmp_path):
    spark.conf.set(PARTITIONS, "2")
    feed_dir, seen = Inbox(tmp_path / "inbox"), set()

    def collect_new_notices(*events) -> set[tuple]:
        if events:
            feed_dir.deliver(
                *[
                    f"{order_id},{event_type},,{epoch(seconds)}"
                    for order_id, event_type, seconds in events
                ]
            )
        job = orders.order_notices(spark, feed_dir.source, str(tmp_path / "output"))
        notices_df = (job.catch_up() if events else job.finish()).result(
            "paid", "timed_out"
        )
        notices = [
            tuple(row)
            for row in notices_df.select(
                "order_id", "status", "notice_seq", "is_correction"
            ).collect()
        ]
        assert seen <= set(notices) and len(notices) == len(set(notices))
        new_notices = set(notices) - seen
        seen.update(new_notices)
        return new_notices

    assert collect_new_notices((1, "create", 0), (2, "pay", 899), (2, "create", 0)) == {
        (2, "paid", 3, False)
    }
    assert collect_new_notices((1, "pay", 900), (3, "pay", 0)) == {
        (1, "timeout", 4, False)
    }
    late_notices = collect_new_notices(
        (1, "pay", 899), (3, "create", 0), (4, "create", 0), (5, "create", 1)
    )
    assert late_notices == {
        (1, "paid", 6, True),
        (3, "paid", 7, False),
        (4, "timeout", 8, False),
    }
    assert collect_new_notices() == {(5, "timeout", None, False)}


@background
def test_final_timeouts_allow_one_minute_of_lateness_then_evict_state(spark, tmp_path):
    spark.conf.set(PARTITIONS, "2")
    feed_dir = Inbox(tmp_path / "inbox")
    output = tmp_path / "output"

    def process_events(*events):
        feed_dir.deliver(
            *[
                f"{order_id},{event_type},,{epoch(seconds)}"
                for order_id, event_type, seconds in events
            ]
        )
        job = orders.final_order_timeouts(
            spark, feed_dir.source, str(output)
        ).catch_up()
        return [
            sorted(row.order_id for row in job.result(name).collect())
            for name in ("paid", "timeouts", "late")
        ]

    assert process_events((1, "create", 0), (2, "create", 0), (9, "modify", 959)) == [
        [],
        [],
        [],
    ]
    assert process_events((1, "pay", 899), (3, "create", 960), (2, "pay", 899)) == [
        [1],
        [2],
        [2],
    ]
    assert_rows(
        spark.read.parquet(str(output / "internal/open_events/batch=1")).select(
            "order_id"
        ),
        [(3,)],
    )


@background
def test_final_timeouts_are_independent_of_batching_and_crashes(
    spark, awkward_data, tmp_path
):
    spark.conf.set(PARTITIONS, "2")
    feed_dir = Inbox(tmp_path / "inbox")
    lines = pq.read_table(table_path(awkward_data, "order_lines")).sort_by("seq")
    for start in range(0, len(lines), 250):
        feed_dir.deliver_table(lines.slice(start, 250))
        delete_last_commits(tmp_path / "output")
        job = orders.final_order_timeouts(
            spark, feed_dir.source, str(tmp_path / "output")
        ).catch_up()
    reference_sql = f"({PLANS['order_timeouts_allowed_lateness'].sql})"
    outcomes_df = (
        job.finish()
        .result("paid", "timeouts")
        .selectExpr("create_seq AS seq", "pay_ts")
    )
    assert_matches_sql(
        outcomes_df,
        f"SELECT seq, pay_ts FROM {reference_sql} WHERE status <> 'late'",
        awkward_data,
    )
    late_df = job.result("late").select("seq")
    assert_matches_sql(
        late_df, f"SELECT seq FROM {reference_sql} WHERE status = 'late'", awkward_data
    )


@background
def test_instant_matches_emit_immediately_and_expiry_waits_for_both_feeds(
    spark, tmp_path
):
    spark.conf.set(PARTITIONS, "2")
    order_feed = Inbox(tmp_path / "orders")
    receipt_feed = Inbox(tmp_path / "receipts")

    def run_and_get_statuses():
        job = payments.instant_payment_matches(
            spark, order_feed.source, receipt_feed.source, str(tmp_path / "output")
        )
        return (
            job.catch_up()
            .result("matched", "unmatched_pays", "unmatched_receipts")
            .select("tx_id", "status")
        )

    order_feed.deliver(
        f"1,pay,a,{epoch(300)}", f"2,pay,b,{epoch(0)}", received_at=at(1)
    )
    receipt_feed.deliver(f"a,card,{epoch(5)}", received_at=at(2))
    assert_rows(run_and_get_statuses(), [("a", "matched")])
    receipt_feed.deliver(f",card,{epoch(6)}", received_at=at(3))
    assert_rows(
        run_and_get_statuses(),
        [("a", "matched"), ("b", "unmatched_pay"), (None, "unmatched_receipt")],
    )


def match_sequentially(events: list[tuple]) -> list[tuple]:
    """Match payments to receipts in arrival order and return ``(pay_seq, receipt_seq)`` pairs.

    Each event is ``(received, side, seq, tx_id, seconds)``, where side 0 is payments and side 1 is receipts.
    """
    pending, max_event_times, results = {}, {}, []

    def emit_unmatched(side: int, seq: int, *_) -> None:
        results.append((None, seq) if side else (seq, None))

    for _, side, seq, tx_id, seconds in sorted(events):
        max_event_times[side] = max(seconds, max_event_times.get(side, seconds))
        previous = pending.pop(tx_id, None)
        if previous and previous[0] != side:
            results.append((previous[1], seq) if side else (seq, previous[1]))
        elif tx_id:
            pending[tx_id] = (side, seq, seconds)
            if previous:
                emit_unmatched(*previous)
        elif side:
            emit_unmatched(side, seq)
        watermark = min(max_event_times.get(feed, float("-inf")) for feed in (0, 1))
        for key in [key for key, event in pending.items() if event[2] + 5 < watermark]:
            emit_unmatched(*pending.pop(key))
    for event in pending.values():
        emit_unmatched(*event)
    return results


@background
def test_instant_matches_are_independent_of_feed_delivery_order(spark, tmp_path):
    spark.conf.set(PARTITIONS, "2")
    choice = random.Random(3).choice
    feed_dirs = [Inbox(tmp_path / "orders"), Inbox(tmp_path / "receipts")]
    feeds = [
        [
            (
                seq // 2,
                side,
                seq,
                choice([*"aaabcdefg", ""]),
                seq - choice([0, 0, 2, 9]),
            )
            for seq in range(120)
        ]
        for side in (0, 1)
    ]
    templates = ("1,pay,{},{}", "{},card,{}")
    batch_bounds = ([0, 61, 70, 75, 120], [0, 11, 40, 111, 120])
    for feed, feed_dir, template, bounds in zip(
        feeds, feed_dirs, templates, batch_bounds
    ):
        rows = [
            (seq, at(received), template.format(tx_id, epoch(seconds)))
            for received, _, seq, tx_id, seconds in feed
        ]
        for start, end in zip(bounds, bounds[1:]):
            feed_dir.deliver_table(arrow_table(rows[start:end], LINE_SCHEMA))
    sources = [
        ParquetFiles(str(feed_dir.folder), files_per_batch=1) for feed_dir in feed_dirs
    ]
    job = payments.instant_payment_matches(
        spark, *sources, str(tmp_path / "output")
    ).finish()
    actual = job.result("matched", "unmatched_pays", "unmatched_receipts").select(
        "pay_seq", "receipt_seq"
    )
    assert_rows(actual, match_sequentially(feeds[0] + feeds[1]))


def test_live_leaderboard_prints_on_window_close_and_on_update(spark, tmp_path, capsys):
    feed_dir = Inbox(tmp_path / "inbox")

    def build_job():
        return items.live_leaderboard(
            spark, feed_dir.source, str(tmp_path / "output"), slide="1 hour", n=1
        )

    def run_and_capture(*events):
        feed_dir.deliver(
            *[
                f"1,{item},1,{behavior},{epoch(seconds)}"
                for item, behavior, seconds in events
            ]
        )
        with settings(spark, {PARTITIONS: "2"}):
            build_job().catch_up()
        return [
            line
            for line in capsys.readouterr().out.split("\n")
            if line.startswith("top1: item=7700")
        ]

    assert (
        run_and_capture((77001, "pv", 0), (77002, "pv", 1), (77003, "pv", 3600)) == []
    )
    assert run_and_capture((77003, "buy", 3601)) == ["top1: item=77001 views=1"]
    assert run_and_capture((77002, "pv", 5), (77004, "pv", -1)) == [
        "top1: item=77004 views=1",
        "top1: item=77002 views=2",
    ]
    stored_df = (
        build_job()
        .result("leaderboards")
        .selectExpr("window_end", "closed_seq", "split(first_report, '\n')[1]")
    )
    assert_rows(
        stored_df, [(at(0), 2, None), (at(3600), 4, "top1: item=77001 views=1")]
    )


@pytest.mark.parametrize("kind", ["folder", "redis"])
def test_new_run_resumes_from_stored_bitmaps(spark, tmp_path, monkeypatch, kind):
    class FakeRedisClient:
        """File-backed fake Redis client that stores one file per bit and per count."""

        def pipeline(self, transaction):
            return self

        def setbit(self, key, position, value):
            (tmp_path / f"bit {key} {position}").touch()

        def positions(self, key):
            return [int(path.name.split()[2]) for path in tmp_path.glob(f"bit {key} *")]

        def bitcount(self, key):
            return len(self.positions(key))

        def strlen(self, key):
            return max(self.positions(key)) // 8 + 1

        def getrange(self, key, start, end):
            length = self.strlen(key)
            return sum(
                1 << 8 * length - 1 - bit for bit in self.positions(key)
            ).to_bytes(length)[start : end + 1]

        def hset(self, name, mapping):
            for field, value in mapping.items():
                (tmp_path / f"{name} {field}").write_text(str(value))

        def hscan_iter(self, name):
            return [
                (path.name.split()[1].encode(), path.read_bytes())
                for path in tmp_path.glob(f"{name} *")
            ]

        def close(self):
            pass

        execute = close

    monkeypatch.setattr(bitmaps, "redis_at", {"redis://cache": FakeRedisClient}.get)
    store = "redis://cache" if kind == "redis" else str(tmp_path / "store")
    window_key = str(epoch(3600) * 1000)
    for run, users in enumerate(([1, 2, 2], [2, 1000])):
        feed_dir = Inbox(tmp_path / f"inbox{run}")
        feed_dir.deliver(
            *[f"{user},1,1,pv,{epoch(user)}" for user in users], f"5,1,1,buy,{epoch(0)}"
        )
        traffic.visitor_store(
            spark, feed_dir.source, str(tmp_path / f"output{run}"), store
        ).catch_up()
    user_1000_hash = sum(
        ord(digit) * BITMAP_SEED**power for power, digit in enumerate(reversed("1000"))
    )
    expected = [
        (window_key, "49", 1),
        (window_key, "50", 1),
        (window_key, str(user_1000_hash), 1),
        ("countTable", window_key, 3),
    ]
    assert_rows(bitmaps.open_bitmap_store(spark, store).entries(), expected)


@background
def test_user_profiles_update_from_all_four_feeds(spark, tmp_path):
    spark.conf.set(PARTITIONS, "2")
    shop, web, ads, logins = feed_dirs = [
        Inbox(tmp_path / name) for name in ("shop", "web", "ads", "logins")
    ]

    def refresh_profiles():
        job = profiles.user_profiles(
            spark,
            *[feed_dir.source for feed_dir in feed_dirs],
            str(tmp_path / "output"),
        )
        return job.catch_up().result("profiles").drop("first_seen_ts")

    shop.deliver(
        f"7,1,4,pv,{epoch(10)}", f"7,1,3,pv,{epoch(11)}", f"7,1,9,buy,{epoch(12)}"
    )
    web.deliver(
        *[
            f"192.0.2.1 {user} - 10/03/2025:00:00:20 +0000 GET /"
            for user in ("+007", "-", "7.0", "8")
        ]
    )
    ads.deliver(
        f"7,1,north,port,{epoch(13)}",
        f"7,1,south,port,{epoch(13)}",
        f"7,1,,port,{epoch(14)}",
    )
    web_only_profile = (8, at(20), at(20), 0, 0, 1, 0, 0, None, None, None)
    assert_rows(
        refresh_profiles(),
        [(7, at(10), at(20), 2, 1, 1, 3, 0, 3, "south", None), web_only_profile],
    )

    delete_last_commits(tmp_path / "output")
    shop.deliver(f"7,1,4,pv,{epoch(-5)}")
    logins.deliver(f"7,192.0.2.5,success,{epoch(1)}", f"7,192.0.2.6,fail,{epoch(2)}")
    assert_rows(
        refresh_profiles(),
        [(7, at(-5), at(20), 3, 1, 1, 3, 1, 4, "south", "192.0.2.5"), web_only_profile],
    )
