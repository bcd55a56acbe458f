"""Tests for micro-batch ingestion: query plan efficiency and handling of malformed, duplicate and late lines.

All input lines, including their IP addresses and the corrupt records, are synthetic.
"""

import re

import pytest
from pyspark.errors import StreamingQueryException
from eventlens.jobs.profiles import user_profiles
from eventlens.jobs.web import hot_urls
from eventlens.operators.skew import SAMPLE_EVERY
from eventlens.sources.feeds import AD_CLICKS, BEHAVIORS, LOGINS, REQUESTS
from eventlens.sources.lines import TextFiles
from eventlens.sources.tables import LINE_SCHEMA
from eventlens.streaming.job import Job
from tests.helpers import (
    MONTH_LATER,
    Inbox,
    arrow_table,
    assert_rows,
    at,
    epoch,
    recorded_plans,
    rows_of,
)

pytestmark = pytest.mark.background


def make_request_line(seconds: int, url: str = "/", user: str = "-") -> str:
    return f"192.0.2.1 {user} - {at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def deliver(feed_dir: Inbox, *lines: tuple[int, str | None]) -> None:
    feed_dir.deliver_table(
        arrow_table([(seq, MONTH_LATER, line) for seq, line in lines], LINE_SCHEMA)
    )


def test_user_profiles_reads_all_feeds_from_one_cached_dataframe(spark, tmp_path):
    feed_dirs = [
        Inbox(tmp_path / feed.name) for feed in (BEHAVIORS, REQUESTS, AD_CLICKS, LOGINS)
    ]
    behaviors, requests, _, logins = feed_dirs
    view = (1, f"7,1,3,pv,{epoch(1)}")
    deliver(
        behaviors,
        view,
        view,
        (2, None),
        (2, None),
        (3, f"7,1,4,,{epoch(2)}"),
        (4, f"7,,3,pv,{epoch(2)}"),
    )
    deliver(
        requests,
        (1, make_request_line(3, user="+007")),
        (2, make_request_line(4, user="guest")),
        (3, " "),
    )
    deliver(
        logins, (1, f"7,192.0.2.9,success,{epoch(5)}"), (2, f"7,,success,{epoch(6)}")
    )

    with recorded_plans(spark) as plans:
        job = user_profiles(
            spark,
            *[feed_dir.source for feed_dir in feed_dirs],
            str(tmp_path / "output"),
        ).catch_up()

    assert_rows(
        job.result("profiles"),
        [(7, at(1), at(6), 2, 0, 1, 0, 0, 3, None, "192.0.2.9", at(1))],
    )
    blank = (BEHAVIORS.name, 2, "blank", None)
    missing_item = (BEHAVIORS.name, 4, "bad_id", f"7,,3,pv,{epoch(2)}")
    assert_rows(
        job.result("rejected"),
        [blank, blank, missing_item, (REQUESTS.name, 3, "blank", " ")],
    )
    rejected_rows_plan, aggregation_plan = plans[:2]
    assert rejected_rows_plan.count("InMemoryTableScan") == 1
    assert aggregation_plan.count("InMemoryTableScan") == 2
    assert "url#" not in aggregation_plan and "item_id#" not in aggregation_plan


@pytest.mark.parametrize("as_text", [False, True])
def test_multi_feed_job_keeps_schema_and_clock_per_feed(spark, as_text, tmp_path):
    requests = Inbox(tmp_path / "requests")
    logins = Inbox(tmp_path / "logins")
    captured = []
    requests.deliver(make_request_line(50, user="007"))
    if as_text:
        (logins.folder / "1.txt").write_text(f"007,,fail,{epoch(20)}\n")
    else:
        logins.deliver(f"007,,fail,{epoch(20)}")

    def capture_batch(batch) -> None:
        for feed in (LOGINS, REQUESTS):
            events = batch.feeds[feed.name].drop("delivery")
            assert events.columns == ["seq", "received_at", *feed.columns]
            captured.extend(rows_of(events.select("seq", "user_id", "ip")))
        captured.append(batch.clock)

    job = Job(spark, str(tmp_path / "output")).read(
        TextFiles(str(logins.folder)) if as_text else logins.source, LOGINS
    )
    job.read(requests.source, REQUESTS).step(capture_batch).catch_up()

    assert captured == [(1, 7, None), (1, "007", "192.0.2.1"), at(20)]
    assert job.results["rejected"].batch_ids() == []


def test_multi_feed_job_evaluates_lateness_per_feed(spark, tmp_path):
    requests = Inbox(tmp_path / "requests")
    logins = Inbox(tmp_path / "logins")
    requests.deliver(
        make_request_line(500, user="7"), None, make_request_line(400, user="7")
    )
    logins.deliver(
        f"7,,fail,{epoch(20)}", f"7,,fail,{epoch(15)}", f"7,,fail,{epoch(5)}"
    )

    job = Job(spark, str(tmp_path / "output"), lateness="10 seconds")
    job.read(requests.source, REQUESTS).read(logins.source, LOGINS).catch_up()

    assert_rows(
        job.result("late").select("feed", "seq", "behind_s"),
        [(REQUESTS.name, 3, 100), (LOGINS.name, 3, 15)],
    )
    assert_rows(job.result("rejected"), [(REQUESTS.name, 2, "blank", None)])


@pytest.mark.parametrize(
    "option, complaint",
    [("in_order", "seq 1 after seq 2"), ("strict", "malformed line 1")],
)
def test_job_without_steps_enforces_validation_options(
    spark, option, complaint, tmp_path
):
    logins = Inbox(tmp_path / "logins")

    def run_job() -> None:
        Job(spark, str(tmp_path / "output")).read(
            logins.source, LOGINS, **{option: True}
        ).catch_up()

    deliver(logins, (2, f"7,,fail,{epoch(1)}"))
    run_job()
    deliver(logins, (1, "torn"))
    with pytest.raises(StreamingQueryException, match=complaint):
        run_job()


def test_chunked_feed_computes_clock_without_materializing_input(spark, tmp_path):
    spark.conf.set(SAMPLE_EVERY, "1")
    requests = Inbox(tmp_path / "requests")
    partially_late = (15, make_request_line(25, "/b"))
    blanks = [(seq, None) for seq in range(2, 14)]
    deliver(
        requests,
        (10**15, make_request_line(5, "/c")),
        partially_late,
        partially_late,
        *blanks,
        (1, make_request_line(95, "/a")),
    )

    with recorded_plans(spark) as plans:
        job = hot_urls(
            spark, requests.source, str(tmp_path / "output"), "20 seconds", "10 seconds"
        ).catch_up()

    assert_rows(
        job.result("ranking"),
        [(at(40), 1, "/b", 2), (at(100), 1, "/a", 1), (at(110), 1, "/a", 1)],
    )
    assert_rows(
        job.result("late").select("seq", "url", "behind_s"), [(10**15, "/c", 90)]
    )
    assert_rows(job.result("rejected").select("seq", "line"), blanks)
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert {re.sub(r"#\d+L?", "", columns) for columns in scanned_columns} == {
        "feed,_piece,clock"
    }
