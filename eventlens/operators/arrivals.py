"""Operators that find the arrival sequence number (``seq``) at which an event-time condition was first met."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from eventlens.functions.time import Duration, to_micros, to_epoch
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import Timeline


def add_reached_seq(
    df: DataFrame, time_col: str, events: DataFrame, row_id: str
) -> DataFrame:
    """Add ``reached_seq``: the lowest ``seq`` among ``events`` with a ``ts`` at or after ``time_col``.

    It is null if there is none. Only distinct timestamps are sorted, however many rows and events share them.
    """
    first_arrivals = events.groupBy(col("ts").alias(time_col)).agg(
        F.min("seq").alias("seq")
    )
    # A lookup timestamp has a null seq, so it sorts before the arrival with the same timestamp.
    merged = first_arrivals.unionByName(
        df.select(time_col).distinct(), allowMissingColumns=True
    )
    reached = Timeline.single(merged, [time_col, "seq"]).running(
        reached_seq=(F.min, col("seq")), reverse=True
    )
    return skew_aware_join(
        df,
        reached.rows.filter(isnull("seq")).select(time_col, "reached_seq"),
        [time_col],
        row_id,
    )


def add_followed_seq(
    starts: DataFrame, follow_ups: DataFrame, keys: Sequence[str], within: Duration
) -> DataFrame:
    """Add ``followed_seq``: the lowest ``seq`` among the key's ``follow_ups`` with an event time in
    ``[ts, ts + within)``. It is null if there is none.

    Time is bucketed into periods of length ``within``. A start event's range covers the rest of its own period and
    the beginning of the next. These are two running minima over one sort, which avoids a pairwise join on hot keys.
    """
    period = to_epoch(col("ts"), within)
    offset = pmod(to_epoch(col("ts"), "1 microsecond"), to_micros(within))
    periods_ahead = col("_periods_ahead")
    replicated = follow_ups.select(
        *keys, "ts", "seq", explode(lit([0, 1])).alias("_periods_ahead")
    )
    merged = starts.unionByName(replicated, allowMissingColumns=True)
    merged = merged.withColumns(
        {"_period": period - zeroifnull(periods_ahead), "_phase": offset}
    )
    return (
        Timeline.of(merged, [*keys, "_period"], ["_phase", "_periods_ahead", "seq"])
        .running(_in_next=(F.min, when(periods_ahead == 1, col("seq"))))
        .running(_in_own=(F.min, when(periods_ahead == 0, col("seq"))), reverse=True)
        .rows.filter(periods_ahead.isNull())
        .select(*starts.columns, least("_in_own", "_in_next").alias("followed_seq"))
    )
