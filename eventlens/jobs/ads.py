"""Click quotas and regional ad statistics from the ad click feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from eventlens.analytics.ads import (
    CLICK_LIMIT,
    QUOTA_KEYS,
    to_blacklist_entries,
    daily_clicks,
    find_quota_violators,
    add_quota_status,
)
from eventlens.functions.time import Duration, utc_day
from eventlens.operators.quota import ACCEPTED, WARNED, Quota
from eventlens.operators.windows import (
    SlidingWindows,
    build_count_query,
    aggregate_tumbling_windows,
)
from eventlens.session import cached
from eventlens.sinks.folders import BatchFolder, materialize_once, store
from eventlens.sources.feeds import AD_CLICKS
from eventlens.sources.lines import LineSource
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.arrival import QuotaCounts
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.lookups import flag_matching_keys
from eventlens.streaming.panes import maintain_windows


@resumable
def click_blacklist(
    spark: SparkSession,
    source: LineSource,
    output: str,
    limit: int = CLICK_LIMIT,
    period: Duration | None = "1 day",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Accept the first ``limit`` clicks to arrive per user, ad and period, and warn once when the quota is exceeded.

    Results: ``accepted`` with the clicks within quota, and ``blacklist (user_id, ad_id, ts, msg)``.
    """
    job = Job(spark, output, lateness, max_lead)
    _filter_clicks(job, source, Quota(QUOTA_KEYS, limit, period))
    return job


@resumable
def clicks_by_province(
    spark: SparkSession,
    source: LineSource,
    output: str,
    limit: int = CLICK_LIMIT,
    period: Duration | None = "1 day",
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Apply the click quota, then count the accepted clicks per sliding window and province.

    Results: those of ``click_blacklist``, and ``provinces (window_end, province, cnt)``, updated in place.
    """
    job = Job(spark, output, lateness, max_lead)
    accepted = _filter_clicks(job, source, Quota(QUOTA_KEYS, limit, period))
    province_counts = job.table(
        "provinces",
        "window_end TIMESTAMP_NTZ, province STRING, cnt BIGINT",
        ["province"],
        "window_end",
    )
    query = build_count_query(["province"], SlidingWindows(size, slide))
    return maintain_windows(
        job, lambda batch: accepted.changes([batch.id]), query, province_counts
    )


@resumable
def quota_by_arrival_clock(
    spark: SparkSession, source: LineSource, output: str, limit: int = CLICK_LIMIT
) -> Job:
    """Apply a click quota that resets at midnight in ingestion time, which clients cannot spoof.

    Result: ``clicks (seq, user_id, ad_id, quota_day, n, status)``. Uses each line's stored
    ``received_at`` rather than processing time, so replays are deterministic.
    """
    job = Job(spark, output).read(source, AD_CLICKS, in_order=True, time="received_at")
    quota_counts = QuotaCounts(job, Quota(QUOTA_KEYS, limit))
    clicks = job.folder(
        "clicks",
        "seq BIGINT, user_id BIGINT, ad_id BIGINT, quota_day DATE, n BIGINT, status STRING",
    )

    def apply_quota(batch: MicroBatch) -> None:
        classified = quota_counts.judge(
            batch, batch.events.select("seq", *QUOTA_KEYS, "ts")
        )
        clicks.write(classified.withColumn("quota_day", utc_day(col("ts"))), batch.id)

    return job.step(apply_quota)


@resumable
def quota_handover(
    spark: SparkSession,
    source: LineSource,
    output: str,
    archive: DataFrame,
    limit: int = CLICK_LIMIT,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Bootstrap the daily quota from archived click counts, so that starting mid-day does not reset it.

    Result: ``quotas (user_id, ad_id, day, carried, accepted, dropped, warned)``, updated in place. Archived
    counts are materialized once, partitioned by day and stored separately from streaming counts, so a restart
    cannot double-count them and each micro-batch reads only the partitions it needs.
    """
    job = Job(spark, output, lateness, max_lead).read(source, AD_CLICKS)
    archived_counts = materialize_once(
        daily_clicks(archive), job.internal / "archived_counts", partition_by=["day"]
    )
    streamed_counts = job.memory("streamed_counts", QUOTA_KEYS, "day")
    quotas = job.table(
        "quotas",
        "user_id BIGINT, ad_id BIGINT, day DATE, carried BIGINT, accepted BIGINT, dropped BIGINT, warned BOOLEAN",
        QUOTA_KEYS,
        "day",
    )
    carried_count = coalesce("carried", lit(0))
    accepted_count = least("clicks", greatest(limit - carried_count, lit(0)))
    dropped_count = col("clicks") - accepted_count
    quota_columns = {
        "carried": carried_count,
        "accepted": accepted_count,
        "dropped": dropped_count,
        "warned": (carried_count <= limit) & (dropped_count > 0),
    }

    def update_quotas(batch: MicroBatch) -> None:
        days = batch.times.days()
        updated_counts = streamed_counts.merge(
            daily_clicks(batch.events), batch.id, days, F.sum("clicks").alias("clicks")
        )
        initial_counts = archived_counts.filter(days.contain("day")).withColumnRenamed(
            "clicks", "carried"
        )
        quotas.write(
            updated_counts.join(
                initial_counts, [*QUOTA_KEYS, "day"], "left"
            ).withColumns(quota_columns),
            batch.id,
        )

    return job.step(update_quotas)


@resumable
def known_offender_filter(
    spark: SparkSession,
    source: LineSource,
    output: str,
    archive: DataFrame,
    limit: int = CLICK_LIMIT,
    size: Duration = "1 hour",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Filter out clicks from user-ad pairs that exceeded their quota in the archive, and count kept and removed clicks.

    Result: ``provinces (window_end, province, kept, removed)``, updated in place. The list of quota violators
    is materialized when the job is first built and is not updated by the stream.
    """
    job = Job(spark, output, lateness, max_lead).read(source, AD_CLICKS)
    violators = materialize_once(
        find_quota_violators(archive, limit), job.internal / "offenders"
    )
    schema = "window_end TIMESTAMP_NTZ, province STRING, kept BIGINT, removed BIGINT"
    province_counts = job.table("provinces", schema, ["province"], "window_end")
    count_exprs = (
        count_if(~col("listed")).alias("kept"),
        count_if("listed").alias("removed"),
    )
    merge_exprs = (F.sum("kept").alias("kept"), F.sum("removed").alias("removed"))

    def update_counts(batch: MicroBatch) -> None:
        clicks = flag_matching_keys(batch.events, violators, QUOTA_KEYS, "listed")
        province_counts.merge(
            aggregate_tumbling_windows(clicks, ["province"], size, *count_exprs),
            batch.id,
            batch.times.widened(later=size),
            *merge_exprs
        )

    return job.step(update_counts)


def route_clicks(
    clicks: DataFrame,
    output: str,
    limit: int = CLICK_LIMIT,
    period: Duration | None = "1 day",
) -> DataFrame:
    """Number archived clicks within their quota and write them partitioned by ``status``."""
    return store(
        add_quota_status(clicks, limit, period), output, partition_by=["status"]
    )


def _filter_clicks(job: Job, source: LineSource, quota: Quota) -> BatchFolder:
    """Add the click source, quota step and ``accepted`` and ``blacklist`` sinks to ``job``; return ``accepted``."""
    quota_counts = QuotaCounts(job, quota)
    accepted = job.folder("accepted", SCHEMAS["ad_clicks"])
    blacklist = job.folder(
        "blacklist", "user_id BIGINT, ad_id BIGINT, ts TIMESTAMP_NTZ, msg STRING"
    )

    def apply_quota(batch: MicroBatch) -> None:
        classified = quota_counts.judge(
            batch, batch.events.select(*accepted.schema.names)
        )
        status = col("status")
        with cached(
            classified.filter(status.isin(ACCEPTED, WARNED))
        ) as accepted_or_warned:
            accepted.write(accepted_or_warned.filter(status == ACCEPTED), batch.id)
            blacklist.write(
                to_blacklist_entries(
                    accepted_or_warned.filter(status == WARNED), quota.limit
                ),
                batch.id,
            )

    job.read(source, AD_CLICKS, in_order=True).step(apply_quota)
    return accepted
