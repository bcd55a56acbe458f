from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, window

from eventlens.analytics import items, traffic
from eventlens.operators.distinct import sliding_distinct
from eventlens.operators.ranking import most_frequent
from eventlens.operators.windows import (
    SlidingWindows,
    window_count,
    window_statistic,
    window_sum_mean,
)
from tests.helpers import EPOCH, assert_rows, at, create_df

SCHEMA = "key INT, ts TIMESTAMP_NTZ"

# Hypothesis strategies for (key, epoch seconds) events and (size, slide) window specs in seconds.
EVENTS = st.lists(
    st.tuples(st.integers(0, 7), st.integers(-60, 60)), min_size=20, max_size=80
)
WINDOW_SPECS = st.sampled_from([(10, 10), (12, 1), (16, 2), (10, 4), (7, 3), (45, 1)])


def from_epoch_seconds(seconds: int):
    return EPOCH + timedelta(seconds=seconds)


def table(spark, events):
    return create_df(
        spark, [(key, from_epoch_seconds(time)) for key, time in events], SCHEMA
    )


def keys_per_window(events, size: int, slide: int) -> dict[int, Counter]:
    """Return the per-key event counts for each window, indexed by window start."""
    windows = defaultdict(Counter)
    for key, time in events:
        for start in range(time - size + 1, time + 1):
            if start % slide == 0:
                windows[start][key] += 1
    return windows


@given(EVENTS, WINDOW_SPECS)
@example([(1, 0), (1, 9), (1, 10), (1, 40)], (10, 10))
def test_window_count_matches_native_spark_windows(spark, events, window_spec):
    size, slide = (f"{seconds} seconds" for seconds in window_spec)
    df = table(spark, events)
    expected_df = (
        df.groupBy(window("ts", size, slide), "key")
        .count()
        .select("window.*", "key", "count")
    )
    assert_rows(window_count(df, ["key"], size, slide), expected_df)


@given(EVENTS, WINDOW_SPECS, st.integers(1, 3))
def test_pruned_ranking_matches_brute_force_ranking(spark, events, window_spec, n):
    windows = SlidingWindows(*[timedelta(seconds=seconds) for seconds in window_spec])
    expected = [
        (from_epoch_seconds(start + window_spec[0]), rank, key, counts[key])
        for start, counts in keys_per_window(events, *window_spec).items()
        for rank, key in enumerate(
            sorted(counts, key=lambda key: (-counts[key], key))[:n], 1
        )
    ]
    assert_rows(most_frequent("key", windows, n).run(table(spark, events)), expected)


@given(EVENTS, WINDOW_SPECS)
def test_sliding_distinct_matches_brute_force_counts(spark, events, window_spec):
    windows = SlidingWindows(*[timedelta(seconds=seconds) for seconds in window_spec])
    expected = [
        (
            from_epoch_seconds(start),
            from_epoch_seconds(start + window_spec[0]),
            counts.total(),
            len(counts),
        )
        for start, counts in keys_per_window(events, *window_spec).items()
    ]
    assert_rows(sliding_distinct(table(spark, events), "key", [], windows), expected)


@pytest.mark.parametrize(
    ("size", "slide"),
    [("0 seconds", None), ("1 minute", "2 minutes"), ("1 minute", "0 seconds")],
)
def test_sliding_windows_reject_invalid_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindows(size, slide)


def test_nulls_are_counted_but_excluded_from_sum_and_mean(spark):
    df = create_df(
        spark,
        [(1, at(0)), (2, at(5)), (None, at(5)), (None, at(100)), (9, None)],
        SCHEMA,
    )
    result = window_sum_mean(df, col("key"), [], "10 seconds", "5 seconds").drop(
        "window_start"
    )
    all_null_windows = [(at(105), 1, None, None), (at(110), 1, None, None)]
    assert_rows(
        result,
        [
            (at(5), 1, 1, 1.0),
            (at(10), 3, 3, 1.5),
            (at(15), 2, 2, 2.0),
            *all_null_windows,
        ],
    )


def test_truncated_mean_drops_fractional_part(spark):
    df = create_df(
        spark,
        [
            (1, 1, 1, None, "pv", from_epoch_seconds(1)),
            (2, 1, 1, None, "buy", from_epoch_seconds(2)),
        ],
        "behavior_events",
    )
    assert_rows(
        traffic.mean_event_time(df), [(from_epoch_seconds(3600), None, 2, 1.5, 1)]
    )


def test_custom_statistic_receives_frequency_table_per_group(spark):
    def describe(frequencies):
        return {"text": str(frequencies.values.tolist())}

    large_key = 2**53 + 1
    df = create_df(
        spark,
        [(large_key, subject, at(0)) for subject in "aabbc"] + [(None, "a", at(0))],
        "key BIGINT, subject STRING, ts TIMESTAMP_NTZ",
    )
    result = window_statistic(df, ["key"], "subject", "1 hour", describe, "text STRING")
    assert_rows(
        result,
        [(at(3600), large_key, "[[1, 1], [2, 2]]"), (at(3600), None, "[[1, 1]]")],
    )


def test_leaderboard_lists_items_in_rank_order(spark):
    ranking = create_df(
        spark,
        [(at(300), rank, 100 + rank, 20 - rank) for rank in (10, 2, 1)],
        "window_end TIMESTAMP_NTZ, rank BIGINT, item_id BIGINT, cnt BIGINT",
    )
    assert items.leaderboards(ranking).first().report.split("\n") == [
        "window end: 2025-03-10 00:05:00.0",
        "top1: item=101 views=19",
        "top2: item=102 views=18",
        "top10: item=110 views=10",
        "=" * 32,
    ]


def test_bitmap_visitors_counts_colliding_ids_once(spark):
    views = create_df(
        spark,
        [(user, user, 1, 1, "pv", at(0)) for user in range(10)],
        "behavior_events",
    )
    assert_rows(traffic.bitmap_visitors(views, bits=4), [(at(3600), 4)])
    assert_rows(traffic.bitmap_visitors(views), traffic.unique_visitors(views))
