"""Brute-force attack detection on the login feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit

from eventlens.analytics.logins import to_burst_warnings, failures
from eventlens.functions.time import Duration
from eventlens.sinks.upserts import DELETED, ChangeSet
from eventlens.sources.feeds import LOGINS
from eventlens.sources.lines import LineSource
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch, get_event_time_ranges
from eventlens.streaming.job import Job
from eventlens.streaming.ordering import (
    RuleEvaluator,
    Publisher,
    apply_rule,
    publish_to_table,
)
from eventlens.streaming.rules import consecutive_rule
from eventlens.streaming.throttle import throttle_rule

# Allowed lateness for out-of-order login events.
LOGIN_LATENESS = "3 seconds"


@resumable
def login_failure_bursts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    n: int = 3,
    within: Duration = "2 seconds",
    lateness: Duration | None = LOGIN_LATENESS,
    max_lead: Duration | None = None,
) -> Job:
    """Warn when a user has ``n`` strictly consecutive login failures in less than ``within``.

    Result: ``warnings (user_id, first_fail_ts, last_fail_ts, last_seq, msg)``. Warnings are emitted after
    ``lateness`` and are final; logins that arrive later go to ``late``. With ``lateness=None``, warnings are
    emitted immediately, every login is processed, and a late success retracts warnings for bursts it interrupts.
    """
    job = Job(spark, output, lateness, max_lead)
    schema = "user_id BIGINT, first_fail_ts TIMESTAMP_NTZ, last_fail_ts TIMESTAMP_NTZ, last_seq BIGINT, msg STRING"
    warnings = job.table("warnings", schema, ["last_seq"], "last_fail_ts")
    return _detect_bursts(
        job,
        source,
        n,
        within,
        publish_to_table(warnings, lambda bursts: to_burst_warnings(bursts, n)),
    )


@resumable
def throttled_login_alerts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    n: int = 3,
    within: Duration = "2 seconds",
    pause: Duration = "5 minutes",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Emit at most one burst alert per user per ``pause`` interval, so that a long attack does not flood the output.

    Result: ``alerts (user_id, alert_ts, suppressed)``. Each alert is emitted immediately, and its count of
    suppressed bursts is updated in place.
    """
    job = Job(spark, output, lateness, max_lead)
    alerts = job.table(
        "alerts",
        "user_id BIGINT, alert_ts TIMESTAMP_NTZ, suppressed BIGINT",
        ["user_id"],
        "alert_ts",
    )
    suppressed_count = aggregate(
        "incidents.cnt", lit(-1).cast("long"), lambda acc, count: acc + count
    )
    publish = publish_to_table(
        alerts,
        lambda df: df.withColumns(
            {"alert_ts": col("ts"), "suppressed": suppressed_count}
        ),
    )
    throttle_evaluator = RuleEvaluator(
        job, "alerts", throttle_rule("user_id", pause), publish
    )

    def throttle_bursts(burst_changes: ChangeSet, batch: MicroBatch) -> None:
        count_deltas = burst_changes.marked().selectExpr(
            "user_id", "ts", f"if({DELETED}, -1L, 1L) AS cnt"
        )
        if time_ranges := get_event_time_ranges(count_deltas):
            throttle_evaluator.update(replace(batch, times=time_ranges), count_deltas)

    return _detect_bursts(job, source, n, within, throttle_bursts)


@resumable
def late_logins(
    spark: SparkSession,
    source: LineSource,
    output: str,
    lateness: Duration = LOGIN_LATENESS,
) -> Job:
    """Report login events that exceed the allowed ``lateness`` and would be missed by the detector.

    Result: ``late``, with each late event and ``behind_s``, its lag in seconds behind the maximum event time
    seen before it.
    """
    return Job(spark, output, lateness).read(source, LOGINS)


def _detect_bursts(
    job: Job, source: LineSource, n: int, within: Duration, publish: Publisher
) -> Job:
    def select_logins(batch: MicroBatch) -> DataFrame:
        return batch.events.select("seq", "user_id", "event_type", "ts")

    rule = consecutive_rule(["user_id"], failures(n), within)
    return apply_rule(job.read(source, LOGINS), "bursts", rule, select_logins, publish)
