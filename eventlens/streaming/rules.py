"""Streaming rules that wrap the sequence and matching operators. Outcomes have the batch operators' columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, interval
from eventlens.operators.matching import (
    has_counterpart,
    match_one_to_one,
    nearest_counterpart,
    tagged_union,
)
from eventlens.operators.patterns import match_consecutive, followed_by
from eventlens.streaming.ordering import Rule


def consecutive_rule(
    keys: Sequence[str], stages: Mapping[str, Column], within: Duration
) -> Rule:
    """Build a ``match_consecutive`` rule. A match takes its ``ts``, ``seq`` and ``settled_at`` from its last event."""
    last_event = col(list(stages)[-1])

    def evaluate(events: DataFrame) -> DataFrame:
        timing = {
            "ts": last_event["ts"],
            "seq": last_event["seq"],
            "settled_at": last_event["ts"],
            "waits": lit(False),
        }
        return match_consecutive(events, keys, stages, within).withColumns(timing)

    return Rule(keys, ["seq"], within, evaluate)


def followed_by_rule(
    keys: Sequence[str], is_start: Column, is_follow_up: Column, within: Duration
) -> Rule:
    """Build a ``followed_by`` rule. A start event is pending until its follow-up event or its deadline."""

    def evaluate(events: DataFrame) -> DataFrame:
        timing = {
            "settled_at": coalesce("followed_ts", "deadline"),
            "waits": isnull("followed_ts"),
        }
        return followed_by(events, keys, is_start, is_follow_up, within).withColumns(
            timing
        )

    return Rule(keys, ["seq"], within, evaluate)


def no_counterpart_rule(keys: Sequence[str], tolerance: Duration) -> Rule:
    """Build a rule that reports ``tagged_union`` events with no counterpart within ``tolerance``, once it elapses."""

    def evaluate(events: DataFrame) -> DataFrame:
        unmatched = (
            nearest_counterpart(events, keys)
            .filter(~has_counterpart(tolerance))
            .drop("nearest_ts")
        )
        return unmatched.withColumns(
            {"settled_at": col("ts") + interval(tolerance), "waits": lit(True)}
        )

    return Rule(keys, ["is_right", "seq"], tolerance, evaluate)


def one_to_one_rule(keys: Sequence[str], tolerance: Duration) -> Rule:
    """Build a ``match_one_to_one`` rule. Matches settle at their later event; unmatched events wait for ``tolerance``.

    A late event can replace one side of an existing match, which can cascade through subsequent matches.
    """
    is_unmatched = ~known("left", "right")
    settled_at = when(is_unmatched, col("ts") + interval(tolerance)).otherwise(
        col("ts")
    )

    def evaluate(events: DataFrame) -> DataFrame:
        return match_one_to_one(events, keys, tolerance).withColumns(
            {"settled_at": settled_at, "waits": is_unmatched}
        )

    def reconstruct_events(outcomes: DataFrame) -> DataFrame:
        left, right = (
            outcomes.filter(known(side)).select(f"{side}.*")
            for side in ("left", "right")
        )
        return tagged_union(left, right, keys)

    return Rule(keys, ["is_right", "seq"], tolerance, evaluate, reconstruct_events)
