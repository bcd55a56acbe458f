"""Tests for streaming jobs: output timing, late-data corrections and state recovery after a restart.

The job is rebuilt for every ``catch_up`` call, so each step also exercises a restart.
"""

import os
import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.analytics.behaviors import is_behavior
from eventlens.analytics.items import hot_items
from eventlens.analytics.payments import reconcile
from eventlens.jobs import ads, items, logins, marketing, orders, payments, traffic, web
from eventlens.paths import SharedPath
from eventlens.sinks.keyvalue import KeyValueHash
from eventlens.sinks.upserts import UpsertTable
from eventlens.sources.feeds import BEHAVIORS, ORDERS, RECEIPTS
from eventlens.sources.lines import ParquetFiles
from eventlens.sources.tables import LINE_SCHEMA, SCHEMAS
from eventlens.streaming.job import MAIN, Job
from eventlens.streaming.ordering import apply_rule, publish_to_table
from eventlens.streaming.rules import consecutive_rule
from tests.helpers import (
    MIDNIGHT,
    MONTH_LATER,
    Inbox,
    arrow_table,
    assert_rows,
    at,
    epoch,
    create_df,
    delete_last_commits,
    settings,
)


@pytest.fixture(autouse=True)
def two_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def nearly_ordered_feeds() -> dict[str, list[tuple]]:
    """Generate dense feeds whose events are at most two seconds out of order."""
    choice = random.Random(1).choice

    def generate_lines(
        make_payload, interval_s: float, count: int = 240
    ) -> list[tuple]:
        return [
            (
                seq,
                MONTH_LATER,
                f"{make_payload(seq)},{epoch(int(seq * interval_s) + choice((0, 0, 1, 2)))}",
            )
            for seq in range(count)
        ]

    def make_order(seq: int) -> str:
        order_id = choice((1, seq // 8, seq // 60, 900 + seq))
        return (
            f"{order_id},{choice(('create,', 'create,', 'pay,a', 'pay,b', 'modify,a'))}"
        )

    def add_time_gaps(feed: list[tuple], gap_s: int) -> list[tuple]:
        parts = [
            (seq, received_at, *line.rsplit(",", 1)) for seq, received_at, line in feed
        ]
        return [
            (seq, received_at, f"{payload},{int(ts) + seq // 35 * gap_s}")
            for seq, received_at, payload, ts in parts
        ]

    return {
        "login_lines": add_time_gaps(
            generate_lines(
                lambda _: f"{choice((1, 1, 2))},,{choice(('fail',) * 6 + ('success',))}",
                0.2,
            ),
            143,
        ),
        "order_lines": add_time_gaps(generate_lines(make_order, 1), 410),
        "receipt_lines": add_time_gaps(
            generate_lines(
                lambda _: f"{choice(('a', 'b', 'c', 'd', 'e', ''))},card", 1
            ),
            410,
        ),
        "behavior_lines": generate_lines(
            lambda _: f"{choice(range(25))},{choice(range(6))},1,{choice(('pv', 'pv', 'buy'))}",
            100,
        ),
        "ad_click_lines": generate_lines(
            lambda _: f"{choice((1, 1, 1, 2))},1,{choice(('north', ''))},port", 600
        ),
    }


def test_order_times_out_when_other_orders_advance_watermark_to_deadline(
    spark, inbox, output
):
    def build_job():
        return orders.order_timeouts(
            spark, inbox.source, str(output), lateness="10 seconds"
        )

    inbox.deliver(
        f"1,create,,{epoch(0)}",
        f"2,create,,{epoch(0)}",
        f"2,pay,x,{epoch(899)}",
        f"3,create,,{epoch(909)}",
    )
    first_run = build_job().catch_up()
    assert_rows(first_run.result("paid"), [(2, 2, "paid", at(0), at(899), at(900))])
    assert_rows(first_run.result("timeouts"), [])

    inbox.deliver(f"4,modify,,{epoch(910)}")
    assert_rows(
        build_job().catch_up().result("timeouts"),
        [(1, 1, "timeout", at(0), None, at(900))],
    )
    assert_rows(
        build_job().finish().result("timeouts").select("order_id"), [(1,), (3,)]
    )
    assert build_job().is_finished()
    assert build_job().finish().result("paid", "timeouts").count() == 3


def test_lifecycle_outcomes_are_emitted_once_as_soon_as_final(spark, inbox, output):
    def ingest_and_get_outcomes(*events):
        inbox.deliver(
            *[
                f"{order_id},{event_type},,{epoch(seconds)}"
                for order_id, event_type, seconds in events
            ]
        )
        job = orders.order_lifecycle(
            spark, inbox.source, str(output), lateness="1 second"
        ).catch_up()
        return [
            sorted(map(tuple, job.result(name).select("order_id", "status").collect()))
            for name in ("paid", "alerts")
        ]

    create_events = [(order_id, "create", 0) for order_id in (1, 2, 3)]
    assert ingest_and_get_outcomes(
        *create_events, (4, "pay", 0), (5, "pay", 0), (1, "pay", 5), (9, "modify", 6)
    ) == [[(1, "paid")], []]
    paid = [(1, "paid"), (4, "pay_before_create")]
    duplicates = [(1, "pay", 200), (1, "create", 200)]
    assert ingest_and_get_outcomes(
        *duplicates, (4, "create", 300), (9, "modify", 301)
    ) == [paid, [(5, "pay_without_create")]]
    alerts = [(2, "paid_late"), (3, "timeout"), (5, "pay_without_create")]
    assert ingest_and_get_outcomes((2, "pay", 1200), (9, "modify", 1201)) == [
        paid,
        alerts,
    ]
    assert ingest_and_get_outcomes((9, "modify", 9000)) == [paid, alerts]


def test_payment_is_unmatched_only_after_both_feeds_pass_its_match_window(
    spark, inbox, output, tmp_path
):
    receipts = Inbox(tmp_path / "receipts")
    job = payments.reconcile_payments(
        spark, inbox.source, receipts.source, str(output), lateness="1 second"
    )
    inbox.deliver(
        f"1,pay,a,{epoch(0)}",
        f"2,pay,b,{epoch(0)}",
        f"3,pay,b,{epoch(1)}",
        f"4,create,,{epoch(500)}",
    )
    receipts.deliver(f"z,card,{epoch(3)}")
    with job.live(every="50 milliseconds") as queries:
        queries[MAIN].processAllAvailable()
        assert_rows(job.result("matched", "unmatched_pays", "unmatched_receipts"), [])
        receipts.deliver(
            f"b,card,{epoch(4)}", f"b,card,{epoch(4)}", f"y,card,{epoch(6)}"
        )
        queries[MAIN].processAllAvailable()
    assert_rows(job.result("matched").select("order_id", "receipt_seq"), [(3, 2)])
    assert_rows(job.result("unmatched_pays").select("order_id"), [(1,), (2,)])
    assert_rows(job.result("unmatched_receipts"), [])


def test_payment_arriving_two_hours_late_retracts_timeout(spark, inbox, output):
    def ingest_and_get_order_ids(*events):
        inbox.deliver(
            *[
                f"{order_id},{event_type},,{epoch(seconds)}"
                for order_id, event_type, seconds in events
            ]
        )
        job = orders.order_timeouts(spark, inbox.source, str(output))
        job.forward(
            "timeouts",
            "test",
            lambda df: forwarded.extend(df.select("order_id", "deleted").collect()),
        ).catch_up()
        return [
            sorted(row.order_id for row in job.result(name).collect())
            for name in ("paid", "timeouts")
        ]

    forwarded = []
    assert ingest_and_get_order_ids(
        (1, "create", 0), (2, "create", 0), (2, "pay", 899)
    ) == [[2], []]
    assert ingest_and_get_order_ids((9, "modify", 900), (3, "create", 7200)) == [
        [2],
        [1],
    ]
    assert ingest_and_get_order_ids((1, "pay", 30)) == [[1, 2], []]
    assert forwarded == [(1, False), (1, True)]
    assert not list(output.glob("internal/checkpoints/*/state"))


@pytest.mark.background
@pytest.mark.parametrize(
    "cuts", [[[0, 1, 2]], [[0, 1], [2]], [[2], [0], [1]], [[0, 2], [1]]], ids=str
)
def test_much_later_second_payment_does_not_change_order_outcome(spark, tmp_path, cuts):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    inbox = Inbox(tmp_path / "inbox")
    lines = [f"1,create,,{epoch(0)}", f"1,pay,a,{epoch(5)}", f"1,pay,b,{epoch(3000)}"]
    for line_indices in cuts:
        inbox.deliver(*[lines[i] for i in line_indices], f"9,modify,,{epoch(2000)}")
        delete_last_commits(tmp_path / "output")
        job = orders.order_lifecycle(
            spark, inbox.source, str(tmp_path / "output")
        ).catch_up()
    assert_rows(job.result("paid", "alerts"), [(1, "paid", at(0), at(5), at(900))])
    assert_rows(
        job.finish().result("paid", "alerts"), [(1, "paid", at(0), at(5), at(900))]
    )


@pytest.mark.background
def test_matches_are_emitted_immediately_and_feed_clocks_persist_across_restarts(
    spark, tmp_path
):
    order_feed = Inbox(tmp_path / "orders")
    receipts = Inbox(tmp_path / "receipts")

    def run_and_get_statuses():
        job = payments.reconcile_payments(
            spark, order_feed.source, receipts.source, str(tmp_path / "output")
        ).catch_up()
        return job.result("matched", "unmatched_pays", "unmatched_receipts").select(
            "tx_id", "status"
        )

    order_feed.deliver(
        f"1,pay,a,{epoch(0)}", f"2,pay,b,{epoch(0)}", f"3,create,,{epoch(500)}"
    )
    assert_rows(run_and_get_statuses(), [])
    receipts.deliver(f"a,card,{epoch(4)}")
    assert_rows(run_and_get_statuses(), [("a", "matched")])
    receipts.deliver(f"z,card,{epoch(5)}")
    assert_rows(run_and_get_statuses(), [("a", "matched"), ("b", "unmatched_pay")])


@pytest.mark.background
def test_late_receipt_triggers_cascading_rematch(spark, tmp_path):
    order_feed = Inbox(tmp_path / "orders")
    receipts = Inbox(tmp_path / "receipts")
    order_feed.deliver(
        *[f"1,pay,ping,{epoch(seconds)}" for seconds in range(10, 600, 6)]
    )
    for times in (range(13, 600, 6), [9], [301]):
        receipts.deliver(*[f"ping,card,{epoch(seconds)}" for seconds in times])
        job = payments.reconcile_payments(
            spark, order_feed.source, receipts.source, str(tmp_path / "output")
        ).catch_up()
    events = [
        feed.events(spark.read.parquet(str(feed_dir.folder)))
        for feed, feed_dir in ((ORDERS, order_feed), (RECEIPTS, receipts))
    ]
    assert_rows(
        job.finish().result("matched", "unmatched_pays", "unmatched_receipts"),
        reconcile(*events),
    )


@pytest.mark.background
def test_late_logins_recompute_subsequent_throttled_alerts(spark, tmp_path):
    inbox = Inbox(tmp_path / "inbox")

    def ingest_and_get_alerts(*events):
        inbox.deliver(
            *[f"1,,{event_type},{epoch(seconds)}" for event_type, seconds in events]
        )
        job = logins.throttled_login_alerts(
            spark, inbox.source, str(tmp_path / "output")
        ).catch_up()
        return job.result("alerts").select("alert_ts", "suppressed")

    def make_burst(end: int) -> list[tuple]:
        return [("fail", end - 1), ("fail", end), ("fail", end)]

    initial_alerts = [(at(seconds), 1) for seconds in range(200, 4001, 400)]
    assert_rows(
        ingest_and_get_alerts(
            *[login for end in range(200, 4001, 200) for login in make_burst(end)]
        ),
        initial_alerts,
    )
    assert_rows(
        ingest_and_get_alerts(*make_burst(0)),
        [(at(seconds), int(seconds < 4000)) for seconds in range(0, 4001, 400)],
    )
    assert_rows(ingest_and_get_alerts(("success", -1)), initial_alerts)


def test_finalized_receipt_still_confirms_pending_payment(
    spark, inbox, output, tmp_path
):
    receipts = Inbox(tmp_path / "receipts")
    inbox.deliver(
        *[
            f"{order_id},pay,a,{epoch(seconds)}"
            for order_id, seconds in [(1, 5), (1, 5), (2, 6)]
        ]
    )
    receipts.deliver(f"a,card,{epoch(0)}")
    for now in (10, 30):
        inbox.deliver(f"9,create,,{epoch(now)}")
        receipts.deliver(f"z,card,{epoch(now)}")
        job = payments.unconfirmed_transactions(
            spark, inbox.source, receipts.source, str(output), lateness="1 second"
        )
        job.catch_up()
    assert_rows(job.result("unmatched_pays").select("order_id"), [(2,)])


def test_every_line_is_processed_late_or_rejected_with_lateness_limit(
    spark, inbox, output
):
    def build_job():
        return logins.login_failure_bursts(spark, inbox.source, str(output))

    inbox.deliver(
        *[
            f"{user},,fail,{epoch(seconds)}"
            for user, seconds in [(1, 0), (1, 0), (2, 8), (2, 8), (3, 10)]
        ]
    )
    build_job().catch_up()
    # The last line is synthetic and deliberately malformed.
    inbox.deliver(
        f"1,,fail,{epoch(1)}", f"2,,fail,{epoch(8)}", f"4,,fail,{epoch(7)}", "junk"
    )
    finished_job = build_job().finish()
    assert_rows(finished_job.result("warnings").drop("msg"), [(2, at(8), at(8), 7)])
    assert_rows(
        finished_job.result("late").select("seq", "user_id", "behind_s"),
        [(6, 1, 9), (8, 4, 3)],
    )
    assert_rows(finished_job.result("rejected").select("seq"), [(9,)])
    processed_df = UpsertTable.open(
        spark, str(output / "internal" / "bursts_events")
    ).read()
    assert_rows(processed_df.select("seq"), [(seq,) for seq in (1, 2, 3, 4, 5, 7)])


def test_late_lines_from_two_feeds_share_one_output(spark, inbox, output, tmp_path):
    receipts = Inbox(tmp_path / "receipts")
    inbox.deliver(f"1,pay,a,{epoch(0)}")
    receipts.deliver(f"z,card,{epoch(100)}", f"a,card,{epoch(1)}")
    job = payments.reconcile_payments(
        spark, inbox.source, receipts.source, str(output), lateness="1 minute"
    ).finish()
    assert_rows(
        job.result("late").select("feed", "tx_id", "order_id"),
        [("receipt_lines", "a", None)],
    )
    assert job.result("unmatched_pays", "unmatched_receipts").count() == 2


def test_late_request_reranks_open_windows_and_closed_windows_are_evicted(
    spark, inbox, output
):
    def ingest_and_get_ranking(*requests):
        inbox.deliver(
            *[
                f"192.0.2.1 - - {at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"
                for seconds, url in requests
            ]
        )
        job = web.hot_urls(
            spark, inbox.source, str(output), size="10 seconds", n=2
        ).catch_up()
        ranking = job.result("ranking").orderBy("rank").collect()
        return [
            [(row.url, row.cnt) for row in ranking if row.window_end == at(end)]
            for end in (5, 10)
        ]

    assert (
        ingest_and_get_ranking((1, "/a"), (2, "/b"), (3, "/c"), (65, "/z"))
        == [[("/a", 1), ("/b", 1)]] * 2
    )
    assert ingest_and_get_ranking((4, "/c"), (66, "/z"), (4, "/b")) == [
        [("/c", 2), ("/a", 1)],
        [("/b", 2), ("/c", 2)],
    ]
    assert ingest_and_get_ranking((71, "/z"), (4, "/a"), (4, "/a")) == [
        [("/c", 2), ("/a", 1)],
        [("/b", 2), ("/c", 2)],
    ]
    assert_rows(
        spark.read.parquet(str(output / "late")).select("seq", "url"),
        [(9, "/a"), (10, "/a")],
    )
    state_df = spark.read.parquet(str(output / "internal" / "open_spans" / "batch=2"))
    assert_rows(state_df.select("url").distinct(), [("/z",)])


def test_counts_are_emitted_for_open_windows_and_updated_by_late_events(
    spark, inbox, output
):
    job = traffic.bitmap_visitors(spark, inbox.source, str(output))
    with job.live(every="50 milliseconds") as queries:

        def ingest_and_get_visitors(*views):
            inbox.deliver(
                *[f"{user},1,1,pv,{epoch(seconds)}" for user, seconds in views]
            )
            queries[MAIN].processAllAvailable()
            return job.result("visitors")

        assert_rows(ingest_and_get_visitors((1, 0), (2, 1), (1, 2)), [(at(3600), 2)])
        assert_rows(
            ingest_and_get_visitors((3, 3), (1, 90_000)),
            [(at(3600), 3), (at(93_600), 1)],
        )
        assert_rows(
            ingest_and_get_visitors((4, 4), (1, 5)), [(at(3600), 4), (at(93_600), 1)]
        )
        assert (
            list(queries) == [MAIN]
            and sum(batch.numInputRows for batch in queries[MAIN].recentProgress) == 7
        )
    assert not any(query.isActive for query in queries.values())


def test_deduplication_keeps_one_state_row_per_event_until_watermark_passes(
    spark, inbox, output
):
    job = orders.deduplicate_orders(
        spark, inbox.source, str(output), lateness="1 minute"
    )
    with job.live(every="50 milliseconds") as queries:

        def ingest_and_get_state_metrics(*times):
            inbox.deliver(*[f"1,create,,{epoch(seconds)}" for seconds in times])
            for query in queries.values():
                query.processAllAvailable()
            return [
                batch.stateOperators
                for batch in query.recentProgress
                if batch.stateOperators
            ][-1]

        assert [
            state.numRowsTotal
            for state in ingest_and_get_state_metrics(0, 0, 1, 2, 2, 2)
        ] == [3]
        [state] = ingest_and_get_state_metrics(1, 500)
        assert state.numRowsTotal == 1 and "rocksdbSstFileSize" in state.customMetrics
    assert job.result("events").count() == 4
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_leaderboard_is_emitted_at_window_end_and_updated_by_late_views(
    spark, inbox, output
):
    def ingest_and_get_new_reports(*views):
        inbox.deliver(*[f"1,{item},1,pv,{epoch(seconds)}" for item, seconds in views])
        job = items.hot_items(
            spark, inbox.source, str(output), slide="1 hour", n=1, reports=True
        )
        forwarded = []
        job.forward(
            "reports", "test", lambda df: forwarded.extend(df.collect())
        ).catch_up()
        return [(row.window_end, row.report.split("\n")[1]) for row in forwarded]

    assert ingest_and_get_new_reports((7, 0), (8, 3599)) == []
    assert ingest_and_get_new_reports((9, 3600)) == [(at(3600), "top1: item=7 views=1")]
    assert ingest_and_get_new_reports((9, 5)) == []
    assert ingest_and_get_new_reports((8, 5)) == [(at(3600), "top1: item=8 views=2")]


def test_quota_without_period_never_resets(spark, inbox, output):
    for day in range(2):
        inbox.deliver(*[f"1,9,north,port,{epoch(day * 86_400)}"] * 2)
        job = ads.click_blacklist(
            spark, inbox.source, str(output), limit=2, period=None
        ).catch_up()
    assert_rows(job.result("accepted").select("seq"), [(1,), (2,)])
    assert_rows(
        job.result("blacklist"), [(1, 9, at(86_400), "more than 2 clicks on one ad")]
    )


def test_very_late_click_does_not_reset_quota(spark, inbox, output):
    for times in ([0, 1, 2 * 86_400], [3]):
        inbox.deliver(*[f"1,9,north,port,{epoch(seconds)}" for seconds in times])
        job = ads.click_blacklist(spark, inbox.source, str(output), limit=1).catch_up()
    assert_rows(job.result("accepted").select("seq"), [(1,), (3,)])
    assert job.result("blacklist").count() == 1


def test_quota_job_fails_on_file_with_out_of_order_seq(spark, inbox, output):
    def deliver_and_build_job(seq: int):
        inbox.deliver_table(
            arrow_table([(seq, MIDNIGHT, f"1,9,north,port,{epoch(0)}")], LINE_SCHEMA)
        )
        return ads.click_blacklist(spark, inbox.source, str(output), limit=1)

    deliver_and_build_job(5).catch_up()
    with pytest.raises(StreamingQueryException, match="delivered seq 4 after seq 5"):
        deliver_and_build_job(4).catch_up()


def test_arrival_clock_quota_accepts_future_dated_click(spark, inbox, output):
    inbox.deliver(f"1,9,north,port,{epoch(10**6)}", received_at=MIDNIGHT)
    job = ads.quota_by_arrival_clock(spark, inbox.source, str(output)).catch_up()
    assert_rows(job.result("clicks"), [(1, 1, 9, date(2025, 3, 10), 1, "accepted")])


def test_files_are_ingested_regardless_of_age(spark, inbox, output):
    for file_number, age_days in ((1, 0), (2, 0), (3, 8)):
        inbox.deliver(f"1,1,1,pv,{epoch(0)}")
        file_path = inbox.folder / f"{file_number}.parquet"
        os.utime(file_path, (file_path.stat().st_mtime - age_days * 86_400,) * 2)
        job = traffic.page_views(spark, inbox.source, str(output)).catch_up()
    assert_rows(job.result("page_views"), [(at(3600), 3)])


def test_merge_is_idempotent_for_redelivered_rows(spark, inbox, output):
    archive_df = create_df(
        spark,
        [(1, 1, 5, 1, "pv", at(50)), (2, 1, 6, 1, "pv", at(1))],
        "behavior_events",
    )
    first_batch = arrow_table(
        [
            (10, MIDNIGHT, f"1,5,1,pv,{epoch(9)}"),
            (11, MIDNIGHT, f"1,7,1,pv,{epoch(9)}"),
        ],
        LINE_SCHEMA,
    )
    inbox.deliver_table(first_batch)
    items.merge_daily_views(spark, inbox.source, str(output), archive_df).catch_up()

    late_batch = arrow_table([(3, MIDNIGHT, f"1,7,1,pv,{epoch(2)}")], LINE_SCHEMA)
    inbox.deliver_table(pa.concat_tables([first_batch, late_batch, late_batch]))
    unreadable_df = archive_df.filter(
        "raise_error('the archive must not be read again') IS NULL"
    )
    merged = (
        items.merge_daily_views(spark, inbox.source, str(output), unreadable_df)
        .catch_up()
        .result("daily_views")
    )
    assert_rows(merged.drop("day"), [(5, 2, at(50)), (6, 1, at(1)), (7, 2, at(9))])


def test_resume_rejects_different_job_or_incompatible_parameters(spark, inbox, output):
    items.hot_items(
        spark, inbox.source, str(output), size="1 hour", lateness="1 minute"
    )
    items.hot_items(
        spark, inbox.source, str(output), size="60 minutes", lateness="2 minutes"
    )
    for build_job, parameters in (
        (items.hot_items, {"n": 4}),
        (items.hot_items, {"lateness": None}),
        (traffic.page_views, {}),
    ):
        with pytest.raises(ValueError, match="use a new folder"):
            build_job(spark, inbox.source, str(output), **parameters)


def test_finished_job_rejects_further_input(spark, inbox, output):
    job = orders.order_timeouts(spark, inbox.source, str(output)).finish()
    assert_rows(job.result("timeouts"), [])
    with pytest.raises(ValueError, match="has been finished"):
        job.catch_up()


def test_latest_counts_are_forwarded_to_key_value_store(spark, inbox, output, tmp_path):
    class FileBackedClient:
        def hset(self, name, mapping):
            for field, value in mapping.items():
                (tmp_path / f"{name} {field[:13]}").write_text(value)

        def close(self):
            pass

    for users in ([1], [1, 2, 3], [4]):
        inbox.deliver(*[f"{user},1,1,pv,{epoch(user * 1000)}" for user in users])
    job = traffic.bitmap_visitors(
        spark, ParquetFiles(str(inbox.folder), files_per_batch=1), str(output)
    )
    job.forward(
        "visitors",
        "store",
        KeyValueHash(FileBackedClient, "uv", "window_end", "uv").write,
    ).catch_up()
    stored = {path.name: path.read_text() for path in tmp_path.glob("uv *")}
    assert stored == {"uv 2025-03-10 01": "3", "uv 2025-03-10 02": "1"}


def test_long_running_ranking_matches_batch_and_lists_directories_only_at_startup(
    spark, inbox, output, monkeypatch
):
    listed_paths = []
    child_names = SharedPath.child_names
    monkeypatch.setattr(
        SharedPath,
        "child_names",
        lambda path: listed_paths.append(str(path)) or child_names(path),
    )
    monkeypatch.setattr(UpsertTable, "snapshot_every", 2)
    randrange = random.Random(5).randrange
    for max_ts in range(1000, 9000, 1000):
        inbox.deliver(
            *[
                f"1,{randrange(6)},1,pv,{epoch(max_ts - randrange(2500))}"
                for _ in range(40)
            ],
            "1,1,1,pv,174156480",
        )
    window_args = {"size": "15 minutes", "slide": "10 minutes"}
    job = items.hot_items(
        spark,
        ParquetFiles(str(inbox.folder), files_per_batch=1),
        str(output),
        **window_args,
    ).catch_up()

    assert (
        max(
            listed_paths.count(path)
            for path in listed_paths
            if path.startswith(str(output))
        )
        <= 3
    )
    assert_rows(
        job.result("ranking"),
        hot_items(
            BEHAVIORS.events(spark.read.parquet(str(inbox.folder))), **window_args
        ),
    )
    assert len(list(output.glob("internal/panes/changes/batch=*"))) < 6


def test_bulk_load_updates_all_affected_windows(spark, inbox, output):
    for hours in ([7], range(250)):
        inbox.deliver(*[f"1,5,1,pv,{epoch(hour * 3600)}" for hour in hours])
        job = items.hot_items(
            spark, inbox.source, str(output), slide="1 hour"
        ).catch_up()
    assert_rows(
        job.result("ranking"),
        [(at(hour * 3600 + 3600), 1, 5, 1 + (hour == 7)) for hour in range(250)],
    )


def test_retrying_failed_finish_flushes_pending_results(spark, inbox, output):
    inbox.deliver(f"1,create,,{epoch(0)}")
    job = orders.order_timeouts(spark, inbox.source, str(output)).catch_up()
    job.results["timeouts"].write = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        job.finish()
    assert (
        orders.order_timeouts(spark, inbox.source, str(output))
        .finish()
        .result("timeouts")
        .count()
        == 1
    )


def test_future_dated_line_does_not_advance_watermark(spark, inbox, output):
    for seconds in (10**8, 0):
        inbox.deliver(f"1,1,1,pv,{epoch(seconds)}", received_at=MIDNIGHT)
        job = traffic.page_views(
            spark, inbox.source, str(output), lateness="3 hours", max_lead="1 hour"
        ).catch_up()
    assert_rows(job.result("page_views"), [(at(3600), 1)])
    assert_rows(job.result("rejected").select("seq", "reason"), [(1, "future_time")])


def test_future_dated_marketing_event_does_not_advance_watermark(spark, inbox, output):
    for epoch_ms in (4102444799999, epoch(0) * 1000):
        inbox.deliver_table(
            arrow_table(
                [("device", "CLICK", "store", epoch_ms)], SCHEMAS["marketing_events"]
            )
        )
        limits = {"lateness": "3 hours", "max_lead": "1 hour"}
        job = marketing.marketing_by_channel(
            spark, inbox.source, str(output), slide="1 hour", **limits
        ).catch_up()
    assert_rows(job.result("counts"), [(at(0), at(3600), "store", "CLICK", 1)])
    assert_rows(job.result("rejected").select("reason"), [("future_time",)])


def test_custom_pattern_matches_across_micro_batches(spark, inbox, output):
    for events in (
        [(1, "pv", 0), (2, "pv", 0), (3, "fav", 20)],
        [(1, "buy", 59), (2, "buy", 60), (3, "fav", 99)],
    ):
        inbox.deliver(
            *[
                f"{user},1,1,{behavior},{epoch(seconds)}"
                for user, behavior, seconds in events
            ]
        )
        job = Job(spark, str(output)).read(inbox.source, BEHAVIORS)
        buys_table = job.table(
            "buys",
            "user_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ",
            keys=["seq"],
            time="ts",
        )
        rule = consecutive_rule(
            ["user_id"],
            {"view": is_behavior("pv"), "buy": is_behavior("buy")},
            within="1 minute",
        )
        apply_rule(
            job, "buys", rule, lambda batch: batch.events, publish_to_table(buys_table)
        ).catch_up()
    assert_rows(job.result("buys"), [(1, 4, at(59))])
