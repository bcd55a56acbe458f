"""Item rankings and view counts from the behavior feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from eventlens.analytics.behaviors import views
from eventlens.analytics.items import daily_item_views, leaderboards
from eventlens.functions.time import Duration, utc_day, utc_time
from eventlens.operators.ranking import most_frequent
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.windows import SlidingWindows
from eventlens.session import cached
from eventlens.sinks.console import write_console
from eventlens.sources.feeds import BEHAVIORS
from eventlens.sources.lines import LineSource, TextFiles
from eventlens.streaming.clock import (
    ONE_MICROSECOND,
    WindowCloseTracker,
    OpenWindows,
    affected_window_ends,
    report_finished_windows,
)
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.panes import maintain_windows

_RANKING_SCHEMA = "window_end TIMESTAMP_NTZ, rank BIGINT, item_id BIGINT, cnt BIGINT"
_LEADERBOARD_SCHEMA = (
    "window_end TIMESTAMP_NTZ, closed_seq BIGINT, first_report STRING, report STRING"
)
_DAILY_VIEWS_SCHEMA = (
    "day DATE, item_id BIGINT, views BIGINT, last_view_ts TIMESTAMP_NTZ"
)


@resumable
def hot_items(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
    n: int = 3,
    reports: bool = False,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Rank the most viewed items of each sliding window.

    Result: ``ranking (window_end, rank, item_id, cnt)``, updated in place as views arrive. If ``reports`` is set,
    also writes ``reports (window_end, report)``: one text leaderboard per closed window, updated on late views.
    """
    job = Job(spark, output, lateness, max_lead).read(source, BEHAVIORS)
    ranking = job.table("ranking", _RANKING_SCHEMA, ["rank"], "window_end")
    maintain_windows(
        job,
        lambda batch: views(batch.events),
        most_frequent("item_id", SlidingWindows(size, slide), n),
        ranking,
    )
    return report_finished_windows(job, ranking, size, leaderboards) if reports else job


@resumable
def live_leaderboard(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
    n: int = 3,
) -> Job:
    """Store and print each window's item leaderboard when the window closes, and again when late views change it.

    Result: ``leaderboards (window_end, closed_seq, first_report, report)``. ``closed_seq`` is the ``seq`` of the
    first line with an event time after the window end, or null if the input ended first. ``first_report`` is a
    snapshot of the report at window close.
    """
    job = Job(spark, output).read(source, BEHAVIORS, clocked=True)
    windows = SlidingWindows(size, slide)
    leaderboard_table = job.table("leaderboards", _LEADERBOARD_SCHEMA, [], "window_end")
    current_ranking, ranking_at_close = (
        job.memory(name, ["rank"], "window_end", _RANKING_SCHEMA)
        for name in ("ranking", "first_ranking")
    )
    open_windows = OpenWindows(job, "item_id", "BIGINT", windows, ONE_MICROSECOND)
    close_tracker = WindowCloseTracker(job, windows)
    maintain_windows(
        job,
        lambda batch: views(batch.events),
        most_frequent("item_id", windows, n),
        current_ranking,
    )
    job.step(
        lambda batch: open_windows.rank(batch, views(batch.events), n, ranking_at_close)
    )

    def publish_reports(batch: MicroBatch) -> None:
        window_ends = affected_window_ends(batch, size)
        reports = leaderboards(
            current_ranking.read(times=window_ends).filter(
                col("window_end") < utc_time(batch.clock)
            )
        )
        first_reports = leaderboards(
            ranking_at_close.read(times=window_ends)
        ).withColumnRenamed("report", "first_report")
        with cached(
            reports.join(
                leaderboard_table.read(batch.id, window_ends),
                ["window_end", "report"],
                "left_anti",
            )
        ) as changed_reports:
            leaderboard_table.write(
                close_tracker.add_to(batch, changed_reports).join(
                    first_reports, "window_end", "left"
                ),
                batch.id,
            )

    def print_reports(changed_reports: DataFrame) -> None:
        write_console(
            changed_reports.orderBy("window_end").select("report"), label="leaderboard"
        )

    return job.step(publish_reports, on_clock=True).forward(
        "leaderboards", "console", print_reports
    )


@resumable
def merge_daily_views(
    spark: SparkSession, source: LineSource, output: str, archive: DataFrame
) -> Job:
    """Incrementally update daily view counts per item, bootstrapped from an archive of behavior events.

    Result: ``daily_views (day, item_id, views, last_view_ts)``. The archive is read once, when the table
    is first built. Redelivered input is deduplicated: numbered lines by ``seq``, even across files,
    and text files by a hash of their events, even if renamed.
    """
    job = Job(spark, output).read(source, BEHAVIORS)
    dedup_keys = ["day", "id"]
    daily_views = job.table("daily_views", _DAILY_VIEWS_SCHEMA, ["item_id"], "day")
    dedup_state = job.memory("merged_deliveries", None, "day")
    if not daily_views.batch_ids():
        daily_views.write(daily_item_views(archive), 0)
        daily_views.compact(before=1)

    def merge_batch(batch: MicroBatch) -> None:
        deduplicated = (
            _deduplicate_by_file(batch.events)
            if isinstance(source, TextFiles)
            else _deduplicate_by_line(batch.events)
        )
        view_events = views(deduplicated).withColumn("day", utc_day(col("ts")))
        days = batch.times.days()
        if dedup_state.batch_ids(batch.id):
            seen_ids = dedup_state.read(batch.id, days).withColumn("known", lit(True))
            view_events = skew_aware_join(
                view_events, seen_ids, dedup_keys, row_id="seq"
            ).filter(isnull("known"))
        merge_exprs = (
            F.sum("views").alias("views"),
            F.max("last_view_ts").alias("last_view_ts"),
        )
        daily_views.merge(
            daily_item_views(view_events), batch.id + 1, days, *merge_exprs
        )
        dedup_state.write(view_events.select(*dedup_keys).distinct(), batch.id)

    return job.step(merge_batch)


def _deduplicate_by_line(events: DataFrame) -> DataFrame:
    """Deduplicate numbered lines and use each line's ``seq`` as its ``id``."""
    return (
        events.select("seq", "item_id", "behavior", "ts")
        .distinct()
        .withColumn("id", col("seq"))
    )


def _deduplicate_by_file(events: DataFrame) -> DataFrame:
    """Drop events from duplicate files and add a hash of each file's events as ``id``."""
    checksum = F.sum(xxhash64(*BEHAVIORS.columns).cast("decimal(38, 0)"))
    file_hashes = events.groupBy("delivery").agg(
        xxhash64(checksum, count("*")).alias("id")
    )
    unique_files = file_hashes.groupBy("id").agg(F.min("delivery").alias("delivery"))
    return skew_aware_join(
        events, unique_files, ["delivery"], row_id="seq", how="inner"
    )
