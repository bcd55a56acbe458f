"""Query plans for app marketing campaign metrics and attribution."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import marketing
from eventlens.jobs import marketing as jobs
from eventlens.plans.replay import replay
from eventlens.plans.sql import sliding_windows_sql
from eventlens.sources.tables import read_table

_POSSIBLE_SQL = "FROM marketing_events WHERE epoch_ms BETWEEN 0 AND 4102444799999"
_TRACKED_SQL = (
    f"({_POSSIBLE_SQL} AND user_id <> '00000000-0000-0000-0000-000000000000')"
)
_WINDOWED_SQL = sliding_windows_sql(
    f"(SELECT *, make_timestamp(epoch_ms * 1000) AS ts {_POSSIBLE_SQL} AND behavior IS DISTINCT FROM 'UNINSTALL')",
    3600,
    10,
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed campaign events, excluding uninstalls, in one-hour windows sliding every ten seconds."""
    return replay(jobs.marketing_total, spark, data_dir, "marketing_events").result(
        "counts"
    )


def marketing_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``marketing_total_job`` counts as a batch backfill."""
    return marketing.marketing_total(_events(spark, data_dir))


MARKETING_TOTAL_JOB_SQL = f"""
    SELECT window_start, window_end, 'AppMarketing' AS channel, '全部计数' AS behavior, count(*) AS cnt
    FROM {_WINDOWED_SQL} GROUP BY window_start, window_end
"""
MARKETING_TOTAL_HISTORY_SQL = MARKETING_TOTAL_JOB_SQL


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed campaign events per channel and behavior in one-hour windows sliding every ten seconds."""
    return replay(
        jobs.marketing_by_channel, spark, data_dir, "marketing_events"
    ).result("counts")


def marketing_by_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``marketing_by_channel_job`` counts as a batch backfill."""
    return marketing.marketing_by_channel(_events(spark, data_dir))


MARKETING_BY_CHANNEL_JOB_SQL = f"""
    SELECT window_start, window_end, channel, behavior, count(*) AS cnt FROM {_WINDOWED_SQL} GROUP BY ALL
"""
MARKETING_BY_CHANNEL_HISTORY_SQL = MARKETING_BY_CHANNEL_JOB_SQL


def marketing_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per channel at each funnel stage: click, download, install and uninstall."""
    return marketing.channel_funnel(_events(spark, data_dir))


MARKETING_CHANNEL_FUNNEL_SQL = f"""
    SELECT channel, count(DISTINCT user_id) FILTER (behavior = 'CLICK') AS clickers,
           count(DISTINCT user_id) FILTER (behavior = 'DOWNLOAD') AS downloaders,
           count(DISTINCT user_id) FILTER (behavior = 'INSTALL') AS installers,
           count(DISTINCT user_id) FILTER (behavior = 'UNINSTALL') AS uninstallers,
           installers / nullif(clickers, 0) AS install_rate, uninstallers / nullif(installers, 0) AS uninstall_rate
    FROM {_TRACKED_SQL} GROUP BY channel
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each device's first install to a channel using last-click attribution."""
    return marketing.install_attribution(_events(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
    SELECT user_id, install_ms,
           first(channel ORDER BY epoch_ms DESC, channel) FILTER (credited) AS channel,
           max(epoch_ms) FILTER (credited) AS click_ms,
           count(*) FILTER (behavior = 'UNINSTALL' AND epoch_ms >= install_ms) > 0 AS uninstalled
    FROM (SELECT *, min(epoch_ms) FILTER (behavior = 'INSTALL') OVER (PARTITION BY user_id) AS install_ms,
                 behavior = 'CLICK' AND channel IS NOT NULL AND epoch_ms <= install_ms AS credited
          FROM {_TRACKED_SQL})
    WHERE install_ms IS NOT NULL GROUP BY user_id, install_ms
"""


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's removal effect: the share of installs that would be lost without it."""
    return marketing.channel_removal_effects(_events(spark, data_dir))
