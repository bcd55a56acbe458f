"""Matching the events of two logs by key and time.

Both sides have the key columns, an event time ``ts`` and an arrival sequence number ``seq``. Apart from
``interval_pairs``, which returns the pairs, these operators avoid pairwise joins: the sides are merged into
one timeline per key, so the cost is a sort even when a hot key dominates both logs.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, as_timedelta, interval, to_epoch
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import Timeline
from eventlens.operators.windows import EVENT_TIME
from eventlens.session import checkpoint

# Sort by event time, then left side before right, then arrival order.
MERGED_ORDER = ("ts", "is_right", "seq")

ROWS_PER_SALT = 200


def tag_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Project both sides to a common schema: ``(*keys, ts, is_right, seq, left, right)``.

    ``left`` and ``right`` are structs; one holds the whole event and the other is null.
    """

    def tag_side(events: DataFrame, is_right: bool) -> DataFrame:
        event = struct(*events.columns)
        null_event = lit(None).cast((left if is_right else right).schema)
        return events.select(
            *keys,
            "ts",
            lit(is_right).alias("is_right"),
            "seq",
            (null_event if is_right else event).alias("left"),
            (event if is_right else null_event).alias("right"),
        )

    return tag_side(left, False), tag_side(right, True)


def tagged_union(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union both sides into one batch or streaming DataFrame with the schema of ``tag_sides``."""
    left_df, right_df = tag_sides(left, right, keys)
    return left_df.unionByName(right_df)


def nearest_counterpart(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``nearest_ts`` to a tagged union: the closest timestamp on the other side, the earlier on a tie.

    It is null if the key is null or has no event on the other side.
    """
    ts, is_right = col("ts"), col("is_right")
    left_ts = when(~is_right, ts)
    right_ts = when(is_right, ts)
    timeline = (
        Timeline.of(merged, keys, MERGED_ORDER)
        .running(_left_before=(F.max, left_ts), _right_before=(F.max, right_ts))
        .running(
            _left_after=(F.min, left_ts), _right_after=(F.min, right_ts), reverse=True
        )
    )
    before = when(is_right, col("_left_before")).otherwise(col("_right_before"))
    after = when(is_right, col("_left_after")).otherwise(col("_right_after"))
    nearest = when(after - ts < ts - before, after).otherwise(coalesce(before, after))
    return timeline.rows.select(
        *merged.columns, when(known(*keys), nearest).alias("nearest_ts")
    )


def has_counterpart(tolerance: Duration) -> Column:
    """Return whether ``nearest_ts`` is within ``tolerance`` of ``ts``, inclusive."""
    return coalesce(
        F.abs(col("nearest_ts") - col("ts")) <= interval(tolerance), lit(False)
    )


def interval_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: Duration
) -> DataFrame:
    """Inner join events that share a key and are at most ``tolerance`` apart: ``(*keys, left, right)``.

    The join key includes a time bucket. A hot key is therefore spread over many tasks and only events that are
    close in time are compared; in batch mode, large buckets are also salted. Also works as a stream-stream
    join, where watermarks evict an event from state once the other side has advanced past its tolerance.
    """
    max_gap = interval(tolerance)
    bucket_size = max(2 * as_timedelta(tolerance), timedelta(microseconds=1))
    time_col = EVENT_TIME if left.isStreaming and EVENT_TIME in left.columns else "ts"

    def bucket_side(events: DataFrame, side: str, bucket: Column) -> DataFrame:
        event = struct(*events.drop(EVENT_TIME).columns)
        return events.select(
            *keys,
            bucket.alias("_slot"),
            col(time_col).alias(f"_{side}_time"),
            event.alias(side),
        )

    ts = col("ts")
    left_df = bucket_side(
        left,
        "left",
        explode(
            sequence(
                to_epoch(ts - max_gap, bucket_size), to_epoch(ts + max_gap, bucket_size)
            )
        ),
    )
    right_df = bucket_side(right, "right", to_epoch(ts, bucket_size))
    within_tolerance = col("_right_time").between(
        col("_left_time") - max_gap, col("_left_time") + max_gap
    )
    joined = (
        left_df.join(right_df, [*keys, "_slot"])
        if left.isStreaming
        else _salted_join(left_df, right_df, [*keys, "_slot"])
    )
    return joined.filter(within_tolerance).select(*keys, "left", "right")


def _salted_join(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join with salted hot keys, so a left row matches only about ``ROWS_PER_SALT`` right rows per salt value.

    A small input can produce many pairs, so the partition count is fixed rather than adapted to the input size.
    """
    num_salts = ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    hot_keys = checkpoint(
        right_df.filter(known(*keys)).groupBy(*keys).agg(num_salts).filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return left_df.join(right_df, keys)
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, salt_expr: str) -> DataFrame:
        joined = skew_aware_join(
            df.withColumn("_lot", xxhash64(side)), hot_keys, keys, row_id="_lot"
        )
        return (
            joined.withColumn("_salt", expr(salt_expr))
            .drop("_lot", "_salts")
            .repartition(num_partitions, *keys, "_salt")
        )

    left_df = add_salt(left_df, "left", "explode(sequence(0L, nvl(_salts, 1) - 1))")
    return left_df.join(
        add_salt(right_df, "right", "pmod(_lot, nvl(_salts, 1))"), [*keys, "_salt"]
    )


def interval_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: Duration
) -> DataFrame:
    """Run ``interval_pairs`` as a full outer join: unmatched events appear once, with the other side null."""
    unmatched = nearest_counterpart(tagged_union(left, right, keys), keys).filter(
        ~has_counterpart(tolerance)
    )
    return interval_pairs(left, right, keys, tolerance).unionByName(
        unmatched.select(*keys, "left", "right")
    )


def match_one_to_one(
    merged: DataFrame, keys: Sequence[str], tolerance: Duration | None
) -> DataFrame:
    """Match the events of a tagged union so that each appears exactly once.

    At most one event per key is pending. If the next event comes from the other side within ``tolerance``
    (``None`` means no timeout), the two are matched; otherwise it replaces the pending event. Events
    with a null key stay unmatched.

    Returns the tagged union with each matched pair merged into the row of its later event.
    """

    def is_pending(earlier: Column, later: Column) -> Column:
        return (
            lit(True)
            if tolerance is None
            else later["ts"] <= earlier["ts"] + interval(tolerance)
        )

    paired = pair_adjacent_events(merged, keys, MERGED_ORDER, is_pending)
    return (
        paired.filter(~col("is_taken"))
        .withColumns(matched_sides())
        .select(*merged.columns)
    )


def pair_adjacent_events(
    merged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_pending: Callable[[Column, Column], Column],
    context: Sequence[str] = (),
) -> DataFrame:
    """Pair each event of a tagged union with its predecessor in ``order``, if unmatched and from the other side.

    ``is_pending`` checks whether the earlier event is still pending at the later one. It receives both as structs
    with ``ts`` and the ``context`` columns. The adjacent events are added in that form as ``previous`` and ``next``,
    along with the flags ``takes`` (matched with ``previous``) and ``is_taken`` (matched with ``next``).

    The rule looks sequential but needs no loop. Where sides alternate and each event is still pending at the
    next, the events form a chain, and exactly those on the opposite side from its first event complete a match.
    """
    current = struct("ts", "is_right", "left", "right", *context)
    previous = col("previous")

    def can_pair(earlier: Column, later: Column) -> Column:
        condition = (
            known(*keys)
            & (earlier["is_right"] != later["is_right"])
            & is_pending(earlier, later)
        )
        return coalesce(condition, lit(False))

    chained = (
        Timeline.of(merged, keys, order)
        .shifted(current, previous=-1, next=1)
        .running(_opener=(F.max, when(~can_pair(previous, current), struct(*order))))
    )
    ends_pair = col("is_right") != col("_opener.is_right")
    return chained.rows.withColumns(
        {"takes": ends_pair, "is_taken": ~ends_pair & can_pair(current, col("next"))}
    ).drop("_opener")


def matched_sides() -> dict[str, Column]:
    """Return ``left`` and ``right`` for a ``pair_adjacent_events`` row, filled in from its matched predecessor."""
    return {
        side: coalesce(side, when(col("takes"), col("previous")[side]))
        for side in ("left", "right")
    }


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    within: Duration | None = None,
) -> DataFrame:
    """Add ``latest``, a struct of the key's last ``history`` event at or before each event.

    Ties are broken by the highest ``seq``. ``latest`` is null if there is no such event less than ``within`` earlier.
    """
    merged = tagged_union(history.filter(known(*keys)), events, keys)
    candidate = when(~col("is_right"), struct("ts", "seq", "left"))
    latest = col("_latest.left")
    if within is not None:
        latest = when(col("ts") < col("_latest.ts") + interval(within), latest)
    timeline = Timeline.of(merged, keys, MERGED_ORDER).running(
        _latest=(F.max, candidate)
    )
    return timeline.rows.filter("is_right").select("right.*", latest.alias("latest"))


def count_following(
    events: DataFrame, follow_ups: DataFrame, keys: Sequence[str], within: Duration
) -> DataFrame:
    """Add ``following``, the number of the key's ``follow_ups`` in ``[ts, ts + within)`` for each event.

    It is computed as the difference between the key's running counts at the two boundaries of that interval.
    """
    boundaries, tagged_follow_ups = tag_sides(
        events, follow_ups.filter(known(*keys)).select(*keys, "ts", "seq"), keys
    )
    boundaries = boundaries.withColumn("_sign", explode(lit([-1, 1]))).withColumn(
        "ts", when(col("_sign") < 0, col("ts")).otherwise(col("ts") + interval(within))
    )
    merged = boundaries.unionByName(tagged_follow_ups, allowMissingColumns=True)
    return (
        Timeline.of(merged, keys, MERGED_ORDER)
        .running(_so_far=(F.sum, col("is_right").cast("int")))
        .rows.filter(~col("is_right"))
        .groupBy("left")
        .agg(F.sum(col("_sign") * col("_so_far")).alias("following"))
        .select("left.*", "following")
    )
