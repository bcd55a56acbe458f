"""Tests comparing the matching operators with naive Python reference implementations."""

from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from eventlens.operators.matching import (
    as_of_join,
    count_following,
    interval_match,
    interval_pairs,
    match_one_to_one,
    nearest_counterpart,
    tagged_union,
)
from eventlens.sources.lines import ParquetFiles
from eventlens.streaming.watermarks import with_event_time
from tests.helpers import Inbox, arrow_table, assert_rows, at, create_df, settings

SCHEMA = "seq BIGINT, key STRING, ts TIMESTAMP_NTZ"
FIVE_SECONDS = timedelta(seconds=5)


def log(*events):
    return [(seq, key, at(seconds)) for seq, (key, seconds) in enumerate(events)]


KEYS = st.sampled_from(["a", "a", "b", "c", None])
LOGS = st.lists(st.tuples(KEYS, st.integers(0, 60)), min_size=15, max_size=50).map(
    lambda events: log(*events)
)


def same_key(left_row, right_row) -> bool:
    return left_row[1] is not None and left_row[1] == right_row[1]


def close_pairs(left, right, tolerance=FIVE_SECONDS):
    return [
        (a[0], b[0])
        for a in left
        for b in right
        if same_key(a, b) and abs(a[2] - b[2]) <= tolerance
    ]


@pytest.mark.usefixtures("whole_or_split_keys")
@given(LOGS, LOGS, st.sampled_from([FIVE_SECONDS, None]))
@example(
    log(("a", 5), ("b", 5), ("c", 5), ("d", 0), ("d", 1)),
    log(("a", 0), ("b", 10), ("c", 11), ("d", 2)),
    FIVE_SECONDS,
)
def test_match_one_to_one_equals_buffering_one_pending_event_per_key(
    spark, left, right, tolerance
):
    expected, pending = [], {}
    for ts, side, seq, key in sorted(
        (ts, side, seq, key)
        for side, rows in enumerate((left, right))
        for seq, key, ts in rows
    ):
        pending_ts, pending_side, pair = pending.pop(key, (None, side, None))
        if (
            key is None
            or pending_side == side
            or (tolerance is not None and ts - pending_ts > tolerance)
        ):
            expected.append(pair := [None, None])
            pending[key] = (ts, side, pair)
        pair[side] = seq
    union_df = tagged_union(
        create_df(spark, left, SCHEMA), create_df(spark, right, SCHEMA), ["key"]
    )
    assert_rows(
        match_one_to_one(union_df, ["key"], tolerance).select("left.seq", "right.seq"),
        expected,
    )


@given(LOGS, LOGS, st.sampled_from([FIVE_SECONDS, timedelta(0)]))
def test_interval_match_equals_full_outer_join(spark, left, right, tolerance):
    pairs = close_pairs(left, right, tolerance)
    unmatched_left = [
        (seq, None) for seq, _, _ in left if all(seq != pair[0] for pair in pairs)
    ]
    unmatched_right = [
        (None, seq) for seq, _, _ in right if all(seq != pair[1] for pair in pairs)
    ]
    result = interval_match(
        create_df(spark, left, SCHEMA),
        create_df(spark, right, SCHEMA),
        ["key"],
        tolerance,
    )
    assert_rows(
        result.select("left.seq", "right.seq"), pairs + unmatched_left + unmatched_right
    )


@pytest.mark.usefixtures("split_keys")
@given(LOGS, LOGS)
def test_nearest_counterpart_breaks_ties_by_earliest_timestamp(spark, left, right):
    def find_nearest_ts(event, candidates):
        timestamps = [
            candidate[2] for candidate in candidates if same_key(event, candidate)
        ]
        return min(timestamps, key=lambda ts: (abs(ts - event[2]), ts), default=None)

    expected = [(False, row[0], find_nearest_ts(row, right)) for row in left] + [
        (True, row[0], find_nearest_ts(row, left)) for row in right
    ]
    union_df = tagged_union(
        create_df(spark, left, SCHEMA), create_df(spark, right, SCHEMA), ["key"]
    )
    assert_rows(
        nearest_counterpart(union_df, ["key"]).select("is_right", "seq", "nearest_ts"),
        expected,
    )


@pytest.mark.usefixtures("split_keys")
@given(LOGS, LOGS)
def test_as_of_join_returns_latest_event_within_tolerance(spark, events, history):
    def find_latest_seq(event):
        candidates = [
            (row[2], row[0])
            for row in history
            if same_key(event, row) and row[2] <= event[2] < row[2] + FIVE_SECONDS
        ]
        return max(candidates)[1] if candidates else None

    result = as_of_join(
        create_df(spark, events, SCHEMA),
        create_df(spark, history, SCHEMA),
        ["key"],
        FIVE_SECONDS,
    )
    assert_rows(
        result.select("seq", "latest.seq"),
        [(event[0], find_latest_seq(event)) for event in events],
    )


@pytest.mark.usefixtures("split_keys")
@given(LOGS, LOGS)
def test_count_following_uses_half_open_interval(spark, left, right):
    def count_in_window(event):
        return sum(
            same_key(event, row) and event[2] <= row[2] < event[2] + FIVE_SECONDS
            for row in right
        )

    result = count_following(
        create_df(spark, left, SCHEMA),
        create_df(spark, right, SCHEMA),
        ["key"],
        FIVE_SECONDS,
    )
    assert_rows(result, [(*event, count_in_window(event)) for event in left])


def test_stream_stream_join_emits_pairs_immediately_and_evicts_state(spark, tmp_path):
    left = log(*[("a", seconds) for seconds in range(10, 310, 4)])
    right = log(*[("a", seconds) for seconds in range(10, 310, 7)])
    streams = []
    for name, rows in (("left", left), ("right", right)):
        feed_dir = Inbox(tmp_path / name)
        for batch_rows in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
            feed_dir.deliver_table(arrow_table(batch_rows, SCHEMA))
        streams.append(
            with_event_time(
                ParquetFiles(str(feed_dir.folder), 1).stream(spark, SCHEMA), "0 seconds"
            )
        )
    pairs = interval_pairs(*streams, ["key"], FIVE_SECONDS)
    query = pairs.writeStream.start(
        str(tmp_path / "pairs"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.processAllAvailable()
    query.stop()
    state = [
        batch.stateOperators[0]
        for batch in query.recentProgress
        if batch.stateOperators
    ][-1]
    assert_rows(
        spark.read.parquet(str(tmp_path / "pairs")).select("left.seq", "right.seq"),
        close_pairs(left, right),
    )
    assert state.numRowsTotal < 10


def test_interval_pairs_spreads_skewed_key_and_time_bucket_across_partitions(spark):
    left = log(*[("a", 3)] * 20, ("b", 3))
    right = log(*[("a", 4)] * 3000, ("b", 4))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = interval_pairs(
            create_df(spark, left, SCHEMA),
            create_df(spark, right, SCHEMA),
            ["key"],
            FIVE_SECONDS,
        )
        partition_sizes = [
            count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == pairs.distinct().count() == 20 * 3000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 2
