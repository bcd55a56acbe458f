"""Query plans for the web server access log."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import web
from eventlens.jobs import web as jobs
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import (
    sliding_windows_sql,
    ranking_sql,
    report_sql,
    window_end_sql,
)
from eventlens.sources.feeds import REQUESTS
from eventlens.sources.tables import read_feed


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most requested URLs in ten-minute windows sliding every five seconds, with unbounded lateness."""
    return replay(jobs.hot_urls, spark, data_dir, "access_lines", lateness=None).result(
        "ranking"
    )


HOT_URLS_JOB_SQL = ranking_sql(
    sliding_windows_sql(well_formed_sql(REQUESTS), 600, 5), "url", 5
)


def hot_urls_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs as in ``hot_urls_job``, but accept late events for only 60 seconds after a window closes."""
    job = replay(
        jobs.hot_urls,
        spark,
        data_dir,
        "access_lines",
        delay="1 second",
        lateness="60 seconds",
    )
    return job.result("ranking")


_CLOCKED_SQL = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS clock
    FROM {well_formed_sql(REQUESTS)})"""

HOT_URLS_ALLOWED_LATENESS_SQL = ranking_sql(
    f"(FROM {sliding_windows_sql(_CLOCKED_SQL, 600, 5)} WHERE clock IS NULL OR window_end + INTERVAL 60 SECOND > clock)",
    "url",
    5,
)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs over the full log in batch and format one text leaderboard per window."""
    return web.leaderboards(web.hot_urls(read_feed(spark, data_dir, REQUESTS)))


HOT_URLS_REPORT_SQL = report_sql(
    HOT_URLS_JOB_SQL, "concat('top', rank, ': url=', url, ' requests=', cnt)"
)


def busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IP addresses by request count in each ten-minute tumbling window."""
    return web.busiest_addresses(read_feed(spark, data_dir, REQUESTS))


BUSIEST_ADDRESSES_SQL = f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY requests DESC, ip) AS rank,
           ip, requests, urls, requests / sum(requests) OVER (PARTITION BY window_end) AS share
    FROM (SELECT {window_end_sql(600)} AS window_end, ip, count(*) AS requests, count(DISTINCT url) AS urls
          FROM {well_formed_sql(REQUESTS)} WHERE ip IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 5
"""


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (at least 1% of an hour's requests) using bounded memory."""
    return web.heavy_urls(read_feed(spark, data_dir, REQUESTS))
