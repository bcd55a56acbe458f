"""Rules over ordered events with deadlines, applied to streams that arrive out of order.

A rule is a batch operator. Each micro-batch runs it again on just the keys and stretches of time that the
new events touch, and compares the outcomes with those on record. Only the differences are published, so
results are live, and a late line corrects them. No state store holds the feed, and a heavy key is split
like in any batch job.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import Duration, as_timedelta, interval, utc_time
from eventlens.session import cached
from eventlens.sinks.folders import Carryover
from eventlens.sinks.upserts import Changes, UpsertTable, difference
from eventlens.streaming.intake import END_OF_TIME, MicroBatch
from eventlens.streaming.job import Job

# Takes the changes to the published outcomes, and the micro-batch that caused them.
Publish = Callable[[Changes, MicroBatch], object]


@dataclass(frozen=True)
class Rule:
    """How outcomes follow from each key's ordered events.

    Attributes:
        keys: Events of different keys do not affect each other.
        identity: The columns that tell apart a key's outcomes with the same ``ts``.
        reach: How far from its own time an event takes part in an outcome.
        outcomes: Takes events and gives their outcomes as if nothing else were to come. Each has the keys, a
            ``ts``, the event time ``settled_at`` from which only a late line can change it, and ``waits``, which
            is true if it reports that something did not happen.
        events_of: For a rule in which one changed outcome may change the next, and so on: gives back the events
            that outcomes consist of.
    """

    keys: Sequence[str]
    identity: Sequence[str]
    reach: Duration
    outcomes: Callable[[DataFrame], DataFrame]
    events_of: Callable[[DataFrame], DataFrame] | None = None


class Outcomes:
    """Keeps a rule's published outcomes current.

    What has happened is published at once, and what has not when the job's clock reaches its ``settled_at``.
    With ``patience``, all outcomes wait until that long after they are settled. If lines that late are refused,
    none is ever taken back.
    """

    def __init__(
        self,
        job: Job,
        name: str,
        rule: Rule,
        publish: Publish,
        patience: Duration | None = None,
    ):
        self._rule = rule
        self._publish = publish
        self._patience = patience
        self._events = job.memory(f"{name}_events", None, "ts")
        self._outcomes = job.memory(
            f"{name}_outcomes", [*rule.keys, *rule.identity], "ts"
        )
        self._waiting_path = job.internal / f"{name}_waiting"
        self._waiting: Carryover | None = None

    def update(self, batch: MicroBatch, events: DataFrame) -> None:
        """Take in the ``events`` of a micro-batch, which lie in its times, and let its clock take effect."""
        is_first = not self._outcomes.batch_ids(batch.id)
        if batch.times:
            self._record(batch, events, is_first)
        elif is_first:
            return
        self._waiting = self._waiting or Carryover(
            self._waiting_path, self._outcomes.schema
        )
        with self._unpublished(batch, is_first) as changes:
            is_due = self._is_due(batch)
            self._publish(Changes(changes.added.filter(is_due), changes.removed), batch)
            if not (is_first and batch.clock == END_OF_TIME):
                self._waiting.write(changes.added.filter(~is_due), batch.id)

    def _record(self, batch: MicroBatch, events: DataFrame, is_first: bool) -> None:
        rule = self._rule
        reach = as_timedelta(self._rule.reach)
        if is_first:
            self._outcomes.write(rule.outcomes(events), batch.id)
        elif rule.events_of is None:
            near = batch.times.widened(reach, reach)
            keys = events.select(*rule.keys)
            earlier = self._events.read(batch.id, near.widened(reach, reach), keys)
            with cached(events.unionByName(earlier)) as together:
                revised = rule.outcomes(together).filter(near.contain("ts"))
                self._outcomes.write(
                    difference(self._outcomes.read(batch.id, near, keys), revised),
                    batch.id,
                )
        else:
            horizon = 4 * reach
            while not self._record_within(
                batch, events, batch.times.widened(2 * reach, horizon)
            ):
                horizon *= 8
        if rule.events_of is None:
            self._events.write(events, batch.id)

    def _record_within(
        self, batch: MicroBatch, events: DataFrame, times: TimeRanges
    ) -> bool:
        """Revise the outcomes in ``times``, unless the changes run on beyond them."""
        rule = self._rule
        with_margin = times.widened(later=2 * as_timedelta(rule.reach))
        with (
            cached(
                self._outcomes.read(batch.id, with_margin, events.select(*rule.keys))
            ) as old,
            cached(
                difference(old, rule.outcomes(events.unionByName(rule.events_of(old))))
            ) as changes,
        ):
            is_contained = changes.filter(~times.contain("ts")).count() == 0
            if is_contained:
                self._outcomes.write(changes, batch.id)
            return is_contained

    @contextmanager
    def _unpublished(self, batch: MicroBatch, is_first: bool) -> Iterator[Changes]:
        """This batch's changes and the waiting outcomes; one that is taken back while it waits cancels out."""
        if is_first:
            yield Changes(self._outcomes.read())
            return
        recorded = Changes.from_marked(
            self._outcomes.upserted([batch.id] if batch.times else [])
        )
        candidates = recorded.added.unionByName(self._waiting.read(before=batch.id))
        with cached(difference(recorded.removed, candidates)) as changes:
            yield Changes.from_marked(changes)

    def _is_due(self, batch: MicroBatch) -> Column:
        settled_at = col("settled_at")
        clock = utc_time(batch.clock)
        if self._patience is None:
            return ~col("waits") | coalesce(settled_at <= clock, lit(False))
        return coalesce(settled_at + interval(self._patience) <= clock, lit(False))


def apply_rule(
    job: Job,
    name: str,
    rule: Rule,
    events: Callable[[MicroBatch], DataFrame],
    publish: Publish,
) -> Job:
    """Apply ``rule`` to the ``events`` of each micro-batch, and ``publish`` its outcomes as ``Outcomes`` says."""
    outcomes = Outcomes(job, name, rule, publish, patience=job.lateness)
    return job.step(lambda batch: outcomes.update(batch, events(batch)), on_clock=True)


def into(
    table: UpsertTable,
    describe: Callable[[DataFrame], DataFrame] = lambda outcomes: outcomes,
) -> Publish:
    """Publish outcomes in ``table``, as ``describe`` presents them."""
    return lambda changes, batch: table.write(changes.map(describe).marked(), batch.id)


def route(
    describe: Callable[[DataFrame], DataFrame],
    *targets: tuple[UpsertTable, Sequence[str]],
) -> Publish:
    """Publish outcomes as ``describe`` presents them, each in the table that is listed with its ``status``."""

    def publish(changes: Changes, batch: MicroBatch) -> None:
        described = changes.map(describe).marked()
        for table, statuses in targets:
            table.write(described.filter(col("status").isin(*statuses)), batch.id)

    return publish
