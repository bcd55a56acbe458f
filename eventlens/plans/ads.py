"""Plans for ad click and click fraud analysis."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import ads
from eventlens.jobs import ads as jobs
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import non_null_rows_sql, sliding_windows_sql, window_end_sql
from eventlens.session import scratch_path
from eventlens.sources.feeds import AD_CLICKS
from eventlens.sources.tables import read_table


def _numbered_clicks_sql(clicks_sql: str, order_by: str, clock: str = "ts") -> str:
    return f"""(
        SELECT *, {clock}::DATE AS day,
               row_number() OVER (PARTITION BY user_id, ad_id, {clock}::DATE ORDER BY {order_by}) AS n,
               CASE WHEN n <= 50 THEN 'accepted' WHEN n = 51 THEN 'warned' ELSE 'blocked' END AS status
        FROM {clicks_sql})"""


def _province_counts_sql(numbered_sql: str) -> str:
    windowed_sql = sliding_windows_sql(
        f"(SELECT province, ts FROM {numbered_sql} WHERE n <= 50)", 3600, 5
    )
    return (
        f"SELECT window_end, province, count(*) AS cnt FROM {windowed_sql} GROUP BY ALL"
    )


def _warnings_sql(numbered_sql: str) -> str:
    return f"SELECT user_id, ad_id, ts, 'more than 50 clicks on one ad' AS msg FROM {numbered_sql} WHERE n = 51"


_FEED_SQL = _numbered_clicks_sql(well_formed_sql(AD_CLICKS), "seq")
_ARCHIVE_SQL = _numbered_clicks_sql(
    non_null_rows_sql("ad_clicks", "user_id", "ad_id", "ts"), "ts, seq"
)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed clicks within the daily quota per province, in one-hour windows sliding every five seconds."""
    return replay(jobs.clicks_by_province, spark, data_dir, "ad_click_lines").result(
        "provinces"
    )


def ad_clicks_by_province_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived clicks per province and sliding window, applying the daily quota in event-time order."""
    return ads.clicks_by_province(_read_archive(spark, data_dir))


AD_CLICKS_BY_PROVINCE_JOB_SQL = _province_counts_sql(_FEED_SQL)
AD_CLICKS_BY_PROVINCE_HISTORY_SQL = _province_counts_sql(_ARCHIVE_SQL)


def ad_click_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one warning for each user, ad and day with more than 50 clicks in the raw feed."""
    return replay(jobs.click_blacklist, spark, data_dir, "ad_click_lines").result(
        "blacklist"
    )


def ad_click_blacklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit blacklist warnings for archived clicks, applying the daily quota in event-time order."""
    return ads.click_blacklist(_read_archive(spark, data_dir))


AD_CLICK_BLACKLIST_JOB_SQL = _warnings_sql(_FEED_SQL)
AD_CLICK_BLACKLIST_HISTORY_SQL = _warnings_sql(_ARCHIVE_SQL)


def ad_click_quota_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived click with its daily row number and quota status: accepted, warned or blocked."""
    routed = jobs.route_clicks(
        _read_archive(spark, data_dir), scratch_path(spark, "routed_clicks")
    )
    return routed.select("seq", "user_id", "ad_id", "ts", "n", "status")


AD_CLICK_QUOTA_STATUS_SQL = (
    f"SELECT seq, user_id, ad_id, ts, n, status FROM {_ARCHIVE_SQL}"
)


def ad_quota_arrival_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw feed click with its status under a quota that resets at midnight by arrival time."""
    return replay(
        jobs.quota_by_arrival_clock, spark, data_dir, "ad_click_lines"
    ).result("clicks")


AD_QUOTA_ARRIVAL_CLOCK_STREAM_SQL = f"""
    SELECT seq, user_id, ad_id, day AS quota_day, n, status
    FROM {_numbered_clicks_sql(well_formed_sql(AD_CLICKS), "seq", clock="received_at")}
"""


def ad_quota_handover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily quotas to the raw feed, using the archive's counts as the initial state."""
    job = replay(
        jobs.quota_handover,
        spark,
        data_dir,
        "ad_click_lines",
        archive=_read_archive(spark, data_dir),
    )
    return job.result("quotas")


AD_QUOTA_HANDOVER_STREAM_SQL = f"""
    SELECT user_id, ad_id, day, carried, count(*) FILTER (carried + n <= 50) AS accepted,
           count(*) FILTER (carried + n > 50) AS dropped, bool_or(carried + n = 51) AS warned
    FROM (SELECT *, coalesce(archived, 0) AS carried
          FROM {_FEED_SQL} LEFT JOIN (SELECT user_id, ad_id, day, count(*) AS archived FROM {_ARCHIVE_SQL} GROUP BY ALL)
          USING (user_id, ad_id, day))
    GROUP BY user_id, ad_id, day, carried
"""


def known_offender_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed clicks per hour and province, split by whether they match a known offender in the archive."""
    archive = _read_archive(spark, data_dir)
    job = replay(
        jobs.known_offender_filter, spark, data_dir, "ad_click_lines", archive=archive
    )
    return job.result("provinces")


KNOWN_OFFENDER_FILTER_STREAM_SQL = f"""
    SELECT {window_end_sql(3600)} AS window_end, province, count(*) - count(listed) AS kept, count(listed) AS removed
    FROM {well_formed_sql(AD_CLICKS)}
    LEFT JOIN (SELECT DISTINCT user_id, ad_id, true AS listed FROM {_ARCHIVE_SQL} WHERE n > 50) USING (user_id, ad_id)
    GROUP BY 1, 2
"""


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily accepted clicks and their distinct users by city, by province and overall."""
    return ads.geo_rollup(_read_archive(spark, data_dir))


AD_GEO_ROLLUP_SQL = f"""
    WITH accepted AS (FROM {_ARCHIVE_SQL} WHERE n <= 50)
    SELECT day, level, province, city, count(*) AS accepted, count(DISTINCT user_id) AS users
    FROM (SELECT day, 'city' AS level, province, city, user_id FROM accepted
          UNION ALL SELECT day, 'province', province, NULL, user_id FROM accepted
          UNION ALL SELECT day, 'all', NULL, NULL, user_id FROM accepted)
    GROUP BY ALL
"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks dropped by the quota and the users responsible, per ad and day."""
    return ads.fraud_impact(_read_archive(spark, data_dir))


AD_FRAUD_IMPACT_SQL = f"""
    SELECT day, ad_id, count(*) FILTER (n <= 50) AS accepted, count(*) FILTER (n > 50) AS dropped,
           count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (n > 50) AS offenders,
           dropped / count(*) AS dropped_share
    FROM {_ARCHIVE_SQL} GROUP BY day, ad_id
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last accepted ad click in the preceding 24 hours."""
    return ads.purchase_attribution(
        _read_archive(spark, data_dir), read_table(spark, data_dir, "behavior_events")
    )


AD_PURCHASE_ATTRIBUTION_SQL = f"""
    SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts AS buy_ts, c.ad_id, c.ts AS click_ts
    FROM {non_null_rows_sql("behavior_events", "user_id", "ts", where="behavior = 'buy'")} b
    LEFT JOIN (FROM {_ARCHIVE_SQL} WHERE n <= 50) c
      ON c.user_id = b.user_id AND c.ts <= b.ts AND c.ts > b.ts - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
"""
