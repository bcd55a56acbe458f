"""Matching two feeds one to one in the order of arrival, so that a match never waits for event time.

The feeds' lines are interleaved by ``received_at``, left before right, then by ``seq``. One feed's deliveries may
run ahead of the other's. Lines received after the slower feed's latest are therefore matched at once but also
carried over, to be matched again with whatever turns out to belong between them.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, when

from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, interval, utc_time
from eventlens.operators.matching import matched_sides, pair_off
from eventlens.operators.timeline import Timeline
from eventlens.session import cached, checkpoint
from eventlens.sinks.folders import Carryover
from eventlens.sinks.upserts import Changes, difference
from eventlens.streaming.intake import END_OF_TIME, MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.ordering import Publish

_ARRIVAL_ORDER = ("received_at", "is_right", "seq")


class Rendezvous:
    """At most one event of a key waits. One from the other side uses it up, and one from its own displaces it.

    It expires when the clock, the lesser of the two feeds' greatest event times, is more than ``patience`` past
    it. Only waiting events and the lines of a feed that is ahead are remembered.
    """

    def __init__(
        self,
        job: Job,
        keys: Sequence[str],
        takes_part: Column,
        patience: Duration,
        publish: Publish,
    ):
        self._folder = job.internal
        self._keys = keys
        self._takes_part = coalesce(takes_part, lit(False))
        self._patience = patience
        self._publish = publish
        self._lines: Carryover | None = None
        self._provisional: Carryover | None = None

    def update(self, batch: MicroBatch, merged: DataFrame) -> None:
        """Take in a tagged union of events with ``received_at``; those that take no part only move the clock.

        Outcomes are published in the shape of the tagged union, with each match folded into its later event.
        """
        arrived = merged.withColumn(
            "received_at", coalesce("left.received_at", "right.received_at")
        )
        self._lines = self._lines or Carryover(
            self._folder / "open_lines", arrived.schema
        )
        self._provisional = self._provisional or Carryover(
            self._folder / "provisional_outcomes", merged.schema
        )
        lines = checkpoint(
            _with_joint_clock(arrived.unionByName(self._lines.read(before=batch.id)))
        )
        paired = pair_off(
            lines.filter(self._takes_part),
            self._keys,
            _ARRIVAL_ORDER,
            lambda earlier, later: ~self._has_expired(earlier["ts"], later["clock"]),
            context=["clock", "received_at"],
        )
        with cached(paired):
            is_waiting = self._is_waiting(known("next"), batch.clock)
            outcomes = paired.filter(~col("is_taken") & ~is_waiting).withColumns(
                matched_sides()
            )
            self._publish_changes(batch, outcomes.select(*merged.columns))
            if batch.clock != END_OF_TIME:
                self._carry_over(batch, lines, paired, outcomes)

    def _publish_changes(self, batch: MicroBatch, outcomes: DataFrame) -> None:
        if not self._provisional.batch_ids(batch.id):
            self._publish(Changes(outcomes), batch)
            return
        with cached(
            difference(self._provisional.read(before=batch.id), outcomes)
        ) as changes:
            self._publish(Changes.from_marked(changes), batch)

    def _carry_over(
        self,
        batch: MicroBatch,
        lines: DataFrame,
        paired: DataFrame,
        outcomes: DataFrame,
    ) -> None:
        """Keep the lines that are not settled in their place, and the clock and waiting events that preceded them."""
        frontier = utc_time(_least_of_greatest(lines, "received_at"))

        def is_settled(received_at: str) -> Column:
            return coalesce(col(received_at) < frontier, isnull(received_at))

        settled = lines.filter(is_settled("received_at"))
        has_successor = known("next") & is_settled("next.received_at")
        was_waiting = is_settled("received_at") & self._is_waiting(
            has_successor, _least_of_greatest(settled, "ts")
        )
        # Without a time of receipt, these rows sort before all that are to come.
        before = paired.filter(was_waiting).select(*lines.drop("received_at").columns)
        clocks = settled.groupBy("is_right").agg(F.max("ts").alias("ts"))
        carried = lines.filter(~is_settled("received_at")).unionByName(
            before, allowMissingColumns=True
        )
        self._lines.write(
            carried.unionByName(clocks, allowMissingColumns=True), batch.id
        )
        self._provisional.write(
            outcomes.filter(was_waiting | ~is_settled("received_at")), batch.id
        )

    def _is_waiting(self, has_successor: Column, clock: datetime | None) -> Column:
        return (
            known(*self._keys)
            & ~col("takes")
            & ~has_successor
            & ~self._has_expired(col("ts"), utc_time(clock))
        )

    def _has_expired(self, ts: Column, clock: Column) -> Column:
        return coalesce(ts + interval(self._patience) < clock, lit(False))


def _with_joint_clock(lines: DataFrame) -> DataFrame:
    """Add the ``clock`` just before each line, which is null until both sides have shown an event."""
    ts, is_right = col("ts"), col("is_right")
    stamped = Timeline.single(lines, _ARRIVAL_ORDER).running(
        left_clock=(F.max, when(~is_right, ts)),
        right_clock=(F.max, when(is_right, ts)),
        inclusive=False,
    )
    clock = when(known("left_clock", "right_clock"), least("left_clock", "right_clock"))
    return stamped.rows.select(*lines.columns, clock.alias("clock"))


def _least_of_greatest(lines: DataFrame, time: str) -> datetime | None:
    """How far both sides have come in ``time``, if each has a line."""
    greatest = lines.agg(
        *[F.max(when(col("is_right") == side, col(time))) for side in (False, True)]
    ).first()
    return None if None in tuple(greatest) else min(greatest)
