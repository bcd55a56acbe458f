"""Per-key quotas: in each period, accept events up to the limit, warn on the next one and block the rest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from eventlens.functions.time import Duration, period_end
from eventlens.operators.ranking import top_n
from eventlens.operators.timeline import EVENT_ORDER, Timeline

ACCEPTED = "accepted"
WARNED = "warned"
BLOCKED = "blocked"


@dataclass(frozen=True)
class Quota:
    """At most ``limit`` events per key and epoch-aligned ``period`` of ``ts``; ``period=None`` never resets."""

    keys: Sequence[str]
    limit: int
    period: Duration | None = "1 day"

    def __post_init__(self):
        if self.limit < 0:
            raise ValueError(f"a quota cannot be negative, got {self.limit}")

    @property
    def scope(self) -> list[str]:
        """The grouping columns for counting events, available after ``with_period``."""
        return [*self.keys, "period_end"]

    def with_period(self, events: DataFrame) -> DataFrame:
        """Add ``period_end``, the time at which an event's quota resets, or null if it never does."""
        null_ts = lit(None).cast("timestamp_ntz")
        return events.withColumn(
            "period_end",
            null_ts if self.period is None else period_end(col("ts"), self.period),
        )

    def status(self, n: Column) -> Column:
        """Return the quota status of the ``n``-th event in a period."""
        return (
            when(n <= self.limit, ACCEPTED)
            .when(n == self.limit + 1, WARNED)
            .otherwise(BLOCKED)
        )

    def judge(
        self, events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
    ) -> DataFrame:
        """Add each event's row number ``n`` within its key and period, and its quota ``status``."""
        numbered = (
            Timeline.of(self.with_period(events), self.scope, order_by)
            .numbered("n")
            .rows
        )
        return numbered.withColumn("status", self.status(col("n"))).drop("period_end")

    def accepted(
        self, events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
    ) -> DataFrame:
        """Return the events within the quota."""
        return (
            self._unblocked(events, order_by)
            .filter(col("status") == ACCEPTED)
            .select(*events.columns)
        )

    def warned(
        self, events: DataFrame, order_by: Sequence[str] = EVENT_ORDER
    ) -> DataFrame:
        """Return the first event that exceeds the quota, if any, for each key and period."""
        return (
            self._unblocked(events, order_by)
            .filter(col("status") == WARNED)
            .select(*events.columns)
        )

    def _unblocked(self, events: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return events with their ``status``. A top-N filter may drop blocked events before the shuffle."""
        if self.limit >= int(
            events.sparkSession.conf.get(
                "spark.sql.optimizer.windowGroupLimitThreshold"
            )
        ):
            return self.judge(events, order_by)
        ranked = top_n(self.with_period(events), self.scope, order_by, self.limit + 1)
        return ranked.withColumn("status", self.status(col("rank")))
