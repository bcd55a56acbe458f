"""URL rankings from the web server's access log, which arrives out of order."""

from pyspark.sql import SparkSession

from eventlens.analytics.web import leaderboards
from eventlens.functions.time import Duration, as_timedelta
from eventlens.operators.ranking import most_frequent
from eventlens.operators.windows import SlidingWindows
from eventlens.sources.feeds import REQUESTS
from eventlens.sources.lines import LineSource
from eventlens.streaming.clock import OpenWindows, report_finished_windows
from eventlens.streaming.definition import resumable
from eventlens.streaming.job import Job
from eventlens.streaming.panes import maintain_windows

_RANKING_SCHEMA = "window_end TIMESTAMP_NTZ, rank BIGINT, url STRING, cnt BIGINT"


@resumable
def hot_urls(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    n: int = 5,
    reports: bool = False,
    delay: Duration = "1 second",
    lateness: Duration | None = "60 seconds",
    max_lead: Duration | None = None,
) -> Job:
    """Rank the ``n`` most requested URLs per sliding window.

    Outputs: ``ranking (window_end, rank, url, cnt)`` and, if ``reports`` is set, one text leaderboard per finished
    window. A late event updates the whole ranking of its windows. A window finishes when event time is ``delay``
    past its end and accepts late events for a further ``lateness``; then it closes and its counts are evicted.
    Events whose windows are all closed go to ``late``. With ``lateness=None`` every event counts in all its windows.
    """
    job = Job(spark, output, max_lead=max_lead)
    windows = SlidingWindows(size, slide)
    ranking_table = job.table("ranking", _RANKING_SCHEMA, ["rank"], "window_end")
    if lateness is None:
        job.read(source, REQUESTS)
        maintain_windows(
            job,
            lambda batch: batch.events,
            most_frequent("url", windows, n),
            ranking_table,
        )
    else:
        open_windows = OpenWindows(
            job, "url", "STRING", windows, as_timedelta(delay) + as_timedelta(lateness)
        )
        job.read(source, REQUESTS, is_late=open_windows.are_all_closed())
        job.step(lambda batch: open_windows.rank(batch, batch.events, n, ranking_table))
    return (
        report_finished_windows(job, ranking_table, size, leaderboards)
        if reports
        else job
    )
