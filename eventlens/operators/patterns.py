"""Pattern matching on per-key event sequences."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from eventlens.functions.time import Duration, interval
from eventlens.operators.timeline import EVENT_ORDER, Timeline


def match_consecutive(
    events: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, Column],
    within: Duration | None = None,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Find strictly consecutive events that match the conditions of ``stages``, one event per stage.

    Any other event with the same key breaks a match, and matches may overlap. The last event must occur less than
    ``within`` after the first.

    Returns the keys and, per stage, a struct of that name with the event's other columns. Conditions
    across stages can be applied as ordinary filters on the result.
    """
    if not stages:
        raise ValueError("a pattern needs at least one stage")
    names = list(stages)
    flags = array(*stages.values())
    payload = [column for column in events.columns if column not in keys]
    # An event that matches no stage is only a placeholder in the ordering, so its payload is not shuffled.
    event = when(
        array_contains(flags, True),
        struct(struct(*payload).alias("row"), flags.alias("fits")),
    )
    timeline = Timeline.of(
        events.select(*keys, *order, event.alias(names[-1])), keys, order
    )
    offsets = {name: index - len(names) + 1 for index, name in enumerate(names[:-1])}
    matches = (
        timeline.shifted(col(names[-1]), **offsets)
        .rows.filter(
            reduce(and_, [col(name)["fits"][index] for index, name in enumerate(names)])
        )
        .select(*keys, *[col(name)["row"].alias(name) for name in names])
    )
    if within is None:
        return matches
    return matches.filter(col(names[-1])["ts"] < col(names[0])["ts"] + interval(within))


def followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: Duration,
    row_id: str = "seq",
) -> DataFrame:
    """Return each event that matches ``first``, with its ``deadline`` and the time it was followed by ``then``.

    ``followed_ts`` is the timestamp of the key's earliest ``then`` event in ``[ts, deadline)``;
    null means that the pattern timed out. Intervening events are ignored, and one
    follow-up event may match several start events.
    """
    is_start = coalesce(first, lit(False))
    relevant = events.filter(first | then).withColumn("_follows_only", ~is_start)
    timeline = Timeline.of(relevant, keys, ["ts", "_follows_only", row_id])
    return (
        timeline.running(
            followed_ts=(F.min, when(then, col("ts"))), reverse=True, inclusive=False
        )
        .rows.filter(~col("_follows_only"))
        .withColumn("deadline", col("ts") + interval(within))
        .withColumn(
            "followed_ts", expr("if(followed_ts < deadline, followed_ts, NULL)")
        )
        .drop("_follows_only")
    )
