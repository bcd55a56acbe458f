"""Query plans for page views, visitors and audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.analytics import audiences, traffic
from eventlens.jobs import traffic as jobs
from eventlens.jobs.profiles import user_profiles
from eventlens.operators.windows import window_sum_mean
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import sliding_windows_sql, views_sql, window_end_sql
from eventlens.session import scratch_path
from eventlens.sinks.bitmaps import open_bitmap_store
from eventlens.sources.feeds import AD_CLICKS, BEHAVIORS, LOGINS, REQUESTS
from eventlens.sources.tables import read_feed, read_table

_HOUR_SQL = f"{window_end_sql(3600)} AS window_end"
_FEED_VIEWS_SQL = views_sql(well_formed_sql(BEHAVIORS))
_VISITS_SQL = views_sql("behavior_events", "user_id", "ts")


def _bit_position_sql(bits: int | str = 2**29) -> str:
    char_codes = "[0::BIGINT] || [ascii(digit)::BIGINT FOR digit IN string_split(user_id::TEXT, '')]"
    return f"list_reduce({char_codes}, lambda h, code: (h * 61 + code) % {bits})"


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour from the raw feed."""
    return replay(jobs.page_views, spark, data_dir, "behavior_lines").result(
        "page_views"
    )


def page_views_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour from the archive."""
    return traffic.page_views(_read_archive(spark, data_dir))


PAGE_VIEWS_JOB_SQL = (
    f"SELECT {_HOUR_SQL}, count(*) AS pv FROM {_FEED_VIEWS_SQL} GROUP BY ALL"
)
PAGE_VIEWS_HISTORY_SQL = f"SELECT {_HOUR_SQL}, count(*) AS pv FROM {views_sql('behavior_events', 'ts')} GROUP BY ALL"


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts per hour from the raw feed."""
    return replay(jobs.unique_visitors, spark, data_dir, "behavior_lines").result(
        "visitors"
    )


def unique_visitors_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts per hour from the archive."""
    return traffic.unique_visitors(_read_archive(spark, data_dir))


UNIQUE_VISITORS_JOB_SQL = f"SELECT {_HOUR_SQL}, count(DISTINCT user_id) AS uv FROM {_FEED_VIEWS_SQL} GROUP BY ALL"
UNIQUE_VISITORS_HISTORY_SQL = (
    f"SELECT {_HOUR_SQL}, count(DISTINCT user_id) AS uv FROM {_VISITS_SQL} GROUP BY ALL"
)


def visitor_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per hour from the raw feed using a fixed-size bitmap."""
    return replay(jobs.bitmap_visitors, spark, data_dir, "behavior_lines").result(
        "visitors"
    )


def visitor_bitmap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per hour from the archive using a fixed-size bitmap."""
    return traffic.bitmap_visitors(_read_archive(spark, data_dir))


_BITS_SET_SQL = f"count(DISTINCT {_bit_position_sql()}) AS uv"
VISITOR_BITMAP_JOB_SQL = (
    f"SELECT {_HOUR_SQL}, {_BITS_SET_SQL} FROM {_FEED_VIEWS_SQL} GROUP BY 1"
)
VISITOR_BITMAP_HISTORY_SQL = (
    f"SELECT {_HOUR_SQL}, {_BITS_SET_SQL} FROM {_VISITS_SQL} GROUP BY 1"
)


def visitor_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw feed into a new key-value store and return its hourly visitor bitmaps and counts."""
    store_path = scratch_path(spark, "visitor_bitmaps")
    replay(jobs.visitor_store, spark, data_dir, "behavior_lines", store=store_path)
    return open_bitmap_store(spark, store_path).entries()


VISITOR_STORE_JOB_SQL = f"""
    WITH bits AS (
        SELECT DISTINCT epoch_ms({window_end_sql(3600)})::TEXT AS store_key, {_bit_position_sql()}::TEXT AS field
        FROM {_FEED_VIEWS_SQL})
    SELECT *, 1::BIGINT AS value FROM bits UNION ALL SELECT 'countTable', store_key, count(*) FROM bits GROUP BY ALL
"""


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user from the raw behavior, web, ad and login feeds."""
    feed_names = [feed.name for feed in (BEHAVIORS, REQUESTS, AD_CLICKS, LOGINS)]
    return (
        replay(user_profiles, spark, data_dir, *feed_names)
        .result("profiles")
        .drop("first_seen_ts")
    )


USER_PROFILES_JOB_SQL = f"""
    WITH activity AS MATERIALIZED (
        SELECT 'shop' AS feed, * FROM {well_formed_sql(BEHAVIORS)}
        UNION ALL BY NAME SELECT 'web' AS feed, try_cast(user_id AS BIGINT) AS user_id, ts
            FROM {well_formed_sql(REQUESTS)} WHERE regexp_full_match(user_id, '[+-]?[0-9]+')
        UNION ALL BY NAME SELECT 'ads' AS feed, * FROM {well_formed_sql(AD_CLICKS)}
        UNION ALL BY NAME SELECT 'logins' AS feed, * FROM {well_formed_sql(LOGINS)}),
    favourites AS (
        SELECT user_id, first(category_id ORDER BY n DESC, category_id) AS top_category_id
        FROM (SELECT user_id, category_id, count(*) AS n FROM activity WHERE behavior = 'pv' GROUP BY ALL) GROUP BY ALL)
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (behavior = 'pv') AS views,
           count(*) FILTER (behavior = 'buy') AS buys, count(*) FILTER (feed = 'web') AS requests,
           count(*) FILTER (feed = 'ads') AS ad_clicks, count(*) FILTER (event_type = 'fail') AS failed_logins,
           top_category_id, last(province ORDER BY ts, seq) FILTER (province IS NOT NULL) AS last_province,
           last(ip ORDER BY ts, seq) FILTER (event_type = 'success' AND ip IS NOT NULL) AS last_login_ip
    FROM activity LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def running_visitor_bitmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly bitmap visitor count after each page view in the raw feed."""
    job = replay(jobs.running_bitmap_visitors, spark, data_dir, "behavior_lines")
    return job.result("running_visitors")


RUNNING_VISITOR_BITMAP_STREAM_SQL = f"""
    SELECT seq, window_end, count(DISTINCT bit) OVER (PARTITION BY window_end ORDER BY seq) AS uv
    FROM (SELECT seq, {_HOUR_SQL}, {_bit_position_sql()} AS bit FROM {_FEED_VIEWS_SQL})
"""


def visitor_bitmap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions for four bitmap sizes."""
    return traffic.bitmap_sizing(_read_archive(spark, data_dir))


VISITOR_BITMAP_SIZING_SQL = f"""
    SELECT {_HOUR_SQL}, bits, count(DISTINCT user_id) AS uv, count(DISTINCT {_bit_position_sql("bits")}) AS bitmap_uv,
           (uv - bitmap_uv) / uv AS lost_share
    FROM (SELECT *, unnest([1024, 1048576, 134217728, 536870912])::BIGINT AS bits FROM {_VISITS_SQL})
    GROUP BY 1, 2
"""


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived page view with the running distinct visitor count for its hour."""
    return traffic.running_unique_visitors(_read_archive(spark, data_dir))


RUNNING_UNIQUE_VISITORS_SQL = f"""
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY window_end ORDER BY ts, seq) AS uv
    FROM (SELECT seq, user_id, ts, {_HOUR_SQL} FROM {_VISITS_SQL})
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact distinct visitors over one-hour windows sliding every five minutes."""
    return traffic.sliding_unique_visitors(_read_archive(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT window_start, window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM {sliding_windows_sql(_VISITS_SQL, 3600, 300)} GROUP BY ALL
"""


def hourly_traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, favourites, purchases, visitors, new visitors and buyers per hour."""
    return traffic.traffic_overview(_read_archive(spark, data_dir))


HOURLY_TRAFFIC_OVERVIEW_SQL = f"""
    SELECT {_HOUR_SQL}, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
           count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
           count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
           count(DISTINCT user_id) FILTER (ts = first_view) AS new_visitors,
           count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
    FROM (SELECT *, min(ts) FILTER (behavior = 'pv') OVER (PARTITION BY user_id) AS first_view FROM behavior_events)
    WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
    GROUP BY 1
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return traffic.visitor_retention(_read_archive(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
    WITH cohorts AS (SELECT user_id, min(ts)::DATE AS cohort_day FROM {_VISITS_SQL} GROUP BY user_id),
    sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size FROM cohorts)
    SELECT cohort_day, (ts::DATE - cohort_day)::INT AS day_offset, count(DISTINCT user_id) AS visitors, cohort_size,
           visitors / cohort_size AS retention
    FROM {_VISITS_SQL} JOIN sized USING (user_id) GROUP BY 1, 2, 4
"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw feed by user with a 30-minute inactivity gap."""
    return replay(jobs.visitor_sessions, spark, data_dir, "behavior_lines").result(
        "sessions"
    )


VISITOR_SESSIONS_STREAM_SQL = f"""
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session
          FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS after_pause
                FROM {well_formed_sql(BEHAVIORS)}))
    GROUP BY user_id, session
"""


def mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and truncated mean event time per hour and category."""
    return traffic.mean_event_time(_read_archive(spark, data_dir))


MEAN_EVENT_TIME_SQL = f"""
    SELECT {_HOUR_SQL}, category_id, count(*) AS cnt, avg(epoch_s) AS mean_epoch_s,
           (sum(epoch_s) // count(*))::BIGINT AS truncated_epoch_s
    FROM (SELECT *, floor(epoch(ts))::BIGINT AS epoch_s FROM behavior_events WHERE ts IS NOT NULL) GROUP BY 1, 2
"""


def window_value_sum_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum and average their finite values by type, in one-hour windows sliding every five minutes."""
    finite_value = when(F.abs("value") < float("inf"), col("value"))
    return window_sum_mean(
        read_table(spark, data_dir, "events"),
        finite_value,
        ["event_type"],
        "1 hour",
        "5 minutes",
    )


WINDOW_VALUE_SUM_MEAN_SQL = f"""
    SELECT window_start, window_end, event_type, count(*) AS cnt,
           sum(value) FILTER (isfinite(value)) AS total, avg(value) FILTER (isfinite(value)) AS mean
    FROM {sliding_windows_sql("events", 3600, 300)} GROUP BY ALL
"""


def approx_sliding_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and estimate visitors from the raw feed over one-hour windows sliding every five minutes."""
    return replay(
        jobs.sliding_visitor_estimates, spark, data_dir, "behavior_lines"
    ).result("visitors")


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly sketches into page views and estimated visitors by day, category, both and overall."""
    output_path = scratch_path(spark, "visitor_summaries")
    return audiences.roll_up_summaries(
        jobs.store_visitor_summaries(_read_archive(spark, data_dir), output_path)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return audiences.audience_overlap(_read_archive(spark, data_dir))


def returning_visitor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check users in the raw feed against a stored Bloom filter of users in the archive."""
    known_users = jobs.store_known_users(
        _read_archive(spark, data_dir), scratch_path(spark, "known_users")
    )
    return audiences.returning_visitors(
        read_feed(spark, data_dir, BEHAVIORS), known_users
    )
