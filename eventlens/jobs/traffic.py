"""Page views, visitors and sessions from the behavior feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from eventlens.analytics import audiences, traffic
from eventlens.analytics.behaviors import BUY, VIEW, is_behavior, views
from eventlens.functions.hashing import BITMAP_BITS, BITMAP_SEED, bitmap_position
from eventlens.functions.time import Duration, period_end
from eventlens.operators.distinct import count_set_bits, with_bitmap_position
from eventlens.operators.membership import build_bloom_filter
from eventlens.operators.windows import SlidingWindows
from eventlens.sinks import folders
from eventlens.sinks.bitmaps import open_bitmap_store
from eventlens.sources.feeds import BEHAVIORS
from eventlens.sources.lines import LineSource
from eventlens.streaming.arrival import DistinctCounts
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.panes import maintain_windows
from eventlens.streaming.sessions import maintain_sessions

_VISITORS_SCHEMA = "window_end TIMESTAMP_NTZ, uv BIGINT"
_SESSION_SCHEMA = "user_id BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"


@resumable
def page_views(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Count page views per tumbling window.

    Output: ``page_views (window_end, pv)``, updated in place as views arrive.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    counts_table = job.table(
        "page_views", "window_end TIMESTAMP_NTZ, pv BIGINT", [], "window_end"
    )

    def merge_counts(batch: MicroBatch) -> None:
        window_ends = batch.times.widened(later=size)
        counts_table.merge(
            traffic.page_views(batch.events, size),
            batch.id,
            window_ends,
            F.sum("pv").alias("pv"),
        )

    return job.step(merge_counts)


@resumable
def unique_visitors(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Compute the exact distinct visitor count per tumbling window.

    Output: ``visitors (window_end, uv)``, updated in place as views arrive.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    visitor_counts = DistinctCounts(
        job, "user_id", size, job.table("visitors", _VISITORS_SCHEMA, [], "window_end")
    )
    return job.step(lambda batch: visitor_counts.add(batch, views(batch.events)))


@resumable
def bitmap_visitors(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Count visitors per tumbling window using a fixed-size bitmap.

    Output: ``visitors (window_end, uv)``, updated in place as views arrive.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    visitors_table = job.table("visitors", _VISITORS_SCHEMA, [], "window_end")

    def get_bitmap_positions(batch: MicroBatch) -> DataFrame:
        return with_bitmap_position(views(batch.events), "user_id", bits, seed)

    return maintain_windows(
        job, get_bitmap_positions, count_set_bits(size, "uv"), visitors_table
    )


@resumable
def visitor_store(
    spark: SparkSession,
    source: LineSource,
    output: str,
    store: str,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
) -> Job:
    """Maintain each window's visitor bitmap and count in a key-value store for other services to read.

    ``store`` is a Redis URL or a directory; ``output`` holds only rejected lines and job checkpoints. A run
    with a new ``output`` and the same parameters continues from the stored bitmaps.
    """
    bitmap_store = open_bitmap_store(spark, store)
    bitmap_columns = period_end(col("ts"), size).alias("window_end"), bitmap_position(
        "user_id", bits, seed
    ).alias("position")

    def update_bitmaps(batch: MicroBatch) -> None:
        bitmap_store.set_bits(
            views(batch.events).select(*bitmap_columns), batch.times.widened(later=size)
        )

    return Job(spark, output).read(source, BEHAVIORS).step(update_bitmaps)


@resumable
def running_bitmap_visitors(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Emit the window's running bitmap visitor count after each view.

    Output: ``running_visitors (seq, window_end, uv)``, one row per view.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS, in_order=True)
    position = bitmap_position("user_id", bits, seed)
    visitor_counts = DistinctCounts(
        job, "position", size, job.memory("totals", [], "window_end")
    )
    counts_sink = job.folder("running_visitors", f"seq BIGINT, {_VISITORS_SCHEMA}")

    def write_running_counts(batch: MicroBatch) -> None:
        counts_sink.write(
            visitor_counts.running(
                batch, views(batch.events).withColumn("position", position)
            ),
            batch.id,
        )

    return job.step(write_running_counts)


@resumable
def sliding_visitor_estimates(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Estimate distinct visitors per sliding window from one small sketch per slide.

    Output: ``visitors (window_end, pv, uv_estimate)``, updated in place as views arrive.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    visitors_table = job.table(
        "visitors",
        "window_end TIMESTAMP_NTZ, pv BIGINT, uv_estimate BIGINT",
        [],
        "window_end",
    )
    query = audiences.visitor_estimates(SlidingWindows(size, slide))
    return maintain_windows(
        job, lambda batch: views(batch.events), query, visitors_table
    )


@resumable
def visitor_sessions(
    spark: SparkSession,
    source: LineSource,
    output: str,
    gap: Duration = "30 minutes",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Sessionize each user's events, ending a session after more than ``gap`` of inactivity.

    Output: ``sessions (user_id, first_ts, last_ts, event_count, views, buys)``, updated in place. A session
    is emitted on its first event, and a late event may extend it or merge it with the next.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    count_exprs = {
        "event_count": count("*"),
        "views": count_if(is_behavior(VIEW)),
        "buys": count_if(is_behavior(BUY)),
    }
    schema = ", ".join([_SESSION_SCHEMA, *(f"{name} BIGINT" for name in count_exprs)])
    return maintain_sessions(
        job, gap, count_exprs, job.table("sessions", schema, ["user_id"], "last_ts")
    )


def store_visitor_summaries(behaviors: DataFrame, output: str) -> DataFrame:
    """Store one mergeable visitor sketch per hour and category to support arbitrary rollups."""
    return folders.store(audiences.hourly_summaries(behaviors), output)


def store_known_users(behaviors: DataFrame, output: str) -> DataFrame:
    """Store a Bloom filter of all users (two bytes per user) to distinguish new users from returning ones."""
    return folders.store(build_bloom_filter(behaviors, "user_id"), output)
