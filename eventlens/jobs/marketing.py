"""Sliding-window counts of app marketing campaign events."""

from pyspark.sql import SparkSession

from eventlens.analytics.marketing import (
    campaign_totals,
    filter_countable_events,
    event_time,
)
from eventlens.functions.time import Duration
from eventlens.operators.windows import PanedQuery, SlidingWindows, build_count_query
from eventlens.sources.lines import ParquetFiles
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.definition import resumable
from eventlens.streaming.job import Job
from eventlens.streaming.panes import maintain_windows

_COUNTS_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, channel STRING, behavior STRING, cnt BIGINT"


@resumable
def marketing_total(
    spark: SparkSession,
    source: ParquetFiles,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "10 seconds",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Count campaign events per sliding window, excluding uninstalls.

    Outputs: ``counts (window_start, window_end, channel, behavior, cnt)`` with constant labels, updated
    in place, and ``rejected`` for events with invalid timestamps.
    """
    job = Job(spark, output, lateness, max_lead)
    return _maintain_window_counts(
        job, source, campaign_totals(SlidingWindows(size, slide))
    )


@resumable
def marketing_by_channel(
    spark: SparkSession,
    source: ParquetFiles,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "10 seconds",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Count campaign events per sliding window, channel and behavior, excluding uninstalls.

    Outputs: ``counts (window_start, window_end, channel, behavior, cnt)``, updated in place, and
    ``rejected`` for events with invalid timestamps.
    """
    job = Job(spark, output, lateness, max_lead)
    return _maintain_window_counts(
        job,
        source,
        build_count_query(["channel", "behavior"], SlidingWindows(size, slide)),
    )


def _maintain_window_counts(job: Job, source: ParquetFiles, query: PanedQuery) -> Job:
    job.records(source, SCHEMAS["marketing_events"], event_time())
    counts_table = job.table(
        "counts", _COUNTS_SCHEMA, ["channel", "behavior"], "window_end"
    )
    return maintain_windows(
        job, lambda batch: filter_countable_events(batch.events), query, counts_table
    )
