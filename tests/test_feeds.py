"""Tests for feed line validation. All input lines, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest
from eventlens.sources.feeds import BEHAVIORS, RECEIPTS, REQUESTS
from tests.helpers import EPOCH, assert_rows, at, create_df, settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_cast_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def lines(spark, texts):
    return create_df(spark, enumerate(texts), "seq BIGINT, line STRING")


def test_padding_signs_leading_zeros_and_extra_fields_are_accepted(spark):
    expected_events = {
        "\t+007 ,-9223372036854775808,2147483647, Pv\0,0\r": (
            7,
            -(2**63),
            2**31 - 1,
            "Pv",
            EPOCH,
        ),
        "1,2,3,,4102444799,more,": (1, 2, 3, None, datetime(2099, 12, 31, 23, 59, 59)),
        '00000000000000000000001,2,3,"a b"\xa0,-0': (1, 2, 3, '"a b"\xa0', EPOCH),
    }
    events, rejected = BEHAVIORS.split(lines(spark, expected_events))
    assert_rows(events.drop("seq"), expected_events.values())
    assert_rows(rejected, [])


def test_malformed_line_is_rejected_with_first_matching_reason(spark):
    expected_reasons = {
        None: "blank",
        " \t\r": "blank",
        "x,2,3,pv": "missing_field",
        "1;2;3;pv;5": "missing_field",
        ",,,,": "bad_id",
        "user_id,item_id,category_id,behavior,ts": "bad_id",
        "1.0,2,3,pv,5": "bad_id",
        "1\x7f,2,3,pv,5": "bad_id",
        "1\N{LINE SEPARATOR},2,3,pv,5": "bad_id",
        "١,2,3,pv,5": "bad_id",
        "9223372036854775808,2,3,pv,5": "bad_id",
        "1,2,2147483648,pv,5": "bad_id",
        "1,2,3,pv,": "bad_time",
        "1,2,3,pv,-1": "bad_time",
        "1,2,3,pv,4102444800": "bad_time",
        "1,2,3,pv,9223372036854775807": "bad_time",
    }
    events, rejected = BEHAVIORS.split(lines(spark, expected_reasons))
    assert_rows(rejected.select("line", "reason"), expected_reasons.items())
    assert_rows(events, [])


def test_transaction_ids_are_parsed_as_strings(spark):
    events = RECEIPTS.events(lines(spark, ["007,card,0", ",,0"]))
    assert_rows(events, [(0, "007", "card", EPOCH), (1, None, None, EPOCH)])


def test_access_log_timestamps_are_validated_and_converted_to_utc(spark):
    expected_timestamps = {
        "10/03/2025:05:09:42 +0800": datetime(2025, 3, 9, 21, 9, 42),
        "29/02/2024:23:59:59 -0030": datetime(2024, 3, 1, 0, 29, 59),
        "01/01/1970:00:00:00 +1800": datetime(1969, 12, 31, 6),
        "\0\t10/03/2025:05:09:42\r \t-1745\0": datetime(2025, 3, 10, 22, 54, 42),
        "29/02/2025:00:00:00 +0000": None,
        "10/13/2025:00:00:00 +0000": None,
        "10/03/2025:24:00:00 +0000": None,
        "10/03/2025:23:59:60 +0000": None,
        "1/3/2025:05:09:42 +0000": None,
        "31/12/1969:23:59:59 +0000": None,
        "01/01/2100:00:00:00 +0000": None,
        "10/03/2025:05:09:42 +1801": None,
        "10/03/2025:05:09:42 +0060": None,
        "10/03/2025:05:09:42 Z": None,
    }
    events, rejected = REQUESTS.split(
        lines(
            spark, [f"192.0.2.1 - - {raw_ts} GET /" for raw_ts in expected_timestamps]
        )
    )
    expected_rows = list(enumerate(expected_timestamps.values()))
    assert_rows(
        events.select("seq", "ts"), [(seq, ts) for seq, ts in expected_rows if ts]
    )
    assert_rows(
        rejected.select("seq", "reason"),
        [(seq, "bad_time") for seq, ts in expected_rows if not ts],
    )


def test_access_log_splits_on_every_space_and_requires_url(spark):
    raw_ts = "10/03/2025:00:00:00 +0000"
    events, rejected = REQUESTS.split(
        lines(
            spark, [f" - x {raw_ts}  /a,b HTTP/1.1", f"192.0.2.1 - - {raw_ts} GET  /a"]
        )
    )
    assert_rows(events, [(0, None, "-", at(0), None, "/a,b")])
    assert_rows(rejected.select("seq", "reason"), [(1, "missing_field")])
