"""Throttle alerts to one per key per cooldown period."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, sort_array, struct

from eventlens.functions.time import Duration, from_epoch, to_micros, to_epoch
from eventlens.streaming.ordering import Rule


def throttle(incidents: DataFrame, key: str, cooldown: Duration) -> DataFrame:
    """Group counts ``(key, ts, cnt)`` into alerts ``(key, ts, incidents)``. Negative counts retract incidents.

    A key's first incident raises an alert, and so does the first one at least ``cooldown`` after the last alert.
    ``incidents`` lists the ``(ts, cnt)`` pairs that an alert covers, at most one per timestamp in the cooldown.

    Each alert depends on the previous one, so a key's timestamps are scanned sequentially. Counts are aggregated
    before the shuffle and sorted by Spark, and the scan holds only one Arrow batch in memory.
    """
    cooldown_us = to_micros(cooldown)

    def assign_alert_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, alert_us = object(), 0
        for batch in batches:
            alert_times = []
            for row_key, time_us in zip(
                batch[key].to_pylist(), batch["time_us"].to_pylist(), strict=True
            ):
                if row_key != current_key or time_us >= alert_us + cooldown_us:
                    current_key, alert_us = row_key, time_us
                alert_times.append(alert_us)
            yield batch.append_column("alert_us", pa.array(alert_times, pa.int64()))

    counts = (
        incidents.groupBy(key, "ts").agg(F.sum("cnt").alias("cnt")).filter("cnt > 0")
    )
    counts = counts.withColumn("time_us", to_epoch(col("ts"), "1 microsecond"))
    return (
        counts.repartition(key)
        .sortWithinPartitions(key, "ts")
        .mapInArrow(
            assign_alert_times, counts.withColumn("alert_us", col("time_us")).schema
        )
        .groupBy(key, "alert_us")
        .agg(sort_array(collect_list(struct("ts", "cnt"))).alias("incidents"))
        .select(
            key, from_epoch(col("alert_us"), "1 microsecond").alias("ts"), "incidents"
        )
    )


def throttle_rule(key: str, cooldown: Duration) -> Rule:
    """Build a ``throttle`` rule. A late incident can shift an alert and, in turn, the alerts that closely follow it."""
    if to_micros(cooldown) == 0:
        raise ValueError("the pause must be positive")

    def evaluate(incidents: DataFrame) -> DataFrame:
        return throttle(incidents, key, cooldown).withColumns(
            {"settled_at": col("ts"), "waits": lit(False)}
        )

    return Rule(
        [key],
        [],
        cooldown,
        evaluate,
        events_of=lambda alerts: alerts.select(key, inline("incidents")),
    )
