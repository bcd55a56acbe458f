"""Stateful counts that accumulate across micro-batches.

State from earlier micro-batches is stored as one aggregate per period, so results do not depend on batch
boundaries. A result that numbers events by arrival requires its feed to be read ``in_order``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from eventlens.functions.time import Duration, period_end
from eventlens.operators.quota import Quota
from eventlens.operators.timeline import Timeline
from eventlens.sinks.upserts import UpsertTable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job


class QuotaCounts:
    """Running event counts per quota key and period."""

    def __init__(self, job: Job, quota: Quota):
        self._quota = quota
        time_expr = (
            "TIMESTAMP_NTZ'1970-01-01'" if quota.period is None else "period_end"
        )
        self._totals = job.memory("quota_totals", quota.keys, time_expr)

    def judge(self, batch: MicroBatch, events: DataFrame) -> DataFrame:
        """Update the totals and return ``events`` with a running count ``n`` by arrival and a quota ``status``."""
        quota = self._quota
        increments = quota.with_period(events).withColumn("n", lit(1).cast("long"))
        timeline = Timeline.of(increments, quota.scope, ["seq"])
        if self._totals.batch_ids(batch.id):
            periods = (
                None
                if quota.period is None
                else batch.times.widened(later=quota.period)
            )
            previous_totals = self._totals.read(
                batch.id, periods, like=increments.select(*quota.scope)
            )
            # A previous total has a null seq, so it sorts first.
            timeline = timeline.over(
                increments.unionByName(previous_totals, allowMissingColumns=True)
            )
        self._totals.write(
            timeline.rows.groupBy(*quota.scope).agg(F.sum("n").alias("n")), batch.id
        )
        numbered = timeline.running(n=(F.sum, col("n"))).rows.filter(isnotnull("seq"))
        return numbered.select(
            *events.columns, "n", quota.status(col("n")).alias("status")
        )


class DistinctCounts:
    """Tracks distinct values per tumbling window and upserts their count into ``totals`` as ``(window_end, uv)``."""

    def __init__(self, job: Job, value: str, size: Duration, totals: UpsertTable):
        self._value = value
        self._size = size
        self._totals = totals
        self._seen = job.memory("seen_values", None, "window_end")

    def add(self, batch: MicroBatch, events: DataFrame) -> DataFrame:
        """Update the counts and return ``(window_end, seq)`` for each event whose value is new to its window."""
        keys = ["window_end", self._value]
        window_ends = batch.times.widened(later=self._size)
        first_seen = (
            self._in_windows(events).groupBy(*keys).agg(F.min("seq").alias("seq"))
        )
        if self._seen.batch_ids(batch.id):
            first_seen = first_seen.join(
                self._seen.read(batch.id, window_ends), keys, "left_anti"
            )
        self._seen.write(first_seen, batch.id)
        new_rows = self._seen.upserted([batch.id]).select("window_end", "seq")
        increments = new_rows.groupBy("window_end").agg(count("*").alias("uv"))
        self._totals.merge(increments, batch.id, window_ends, F.sum("uv").alias("uv"))
        return new_rows

    def running(self, batch: MicroBatch, events: DataFrame) -> DataFrame:
        """Call ``add`` and return the window's running distinct count at each event as ``(seq, window_end, uv)``."""
        windowed = self._in_windows(events).select("window_end", "seq")
        increments = windowed.join(
            self.add(batch, events).withColumn("uv", lit(1)),
            ["window_end", "seq"],
            "left",
        )
        previous_totals = self._totals.read(
            batch.id, batch.times.widened(later=self._size)
        )
        # A window's previous total has a null seq, so it sorts first.
        combined = increments.unionByName(previous_totals, allowMissingColumns=True)
        timeline = (
            Timeline.of(windowed, ["window_end"], ["seq"])
            .over(combined)
            .running(uv=(F.sum, col("uv")))
        )
        return timeline.rows.filter(isnotnull("seq")).select("seq", "window_end", "uv")

    def _in_windows(self, events: DataFrame) -> DataFrame:
        return events.withColumn("window_end", period_end(col("ts"), self._size))
