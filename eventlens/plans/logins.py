"""Query plans for login attack detection."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import logins
from eventlens.jobs import logins as jobs
from eventlens.plans.ads import AD_CLICK_BLACKLIST_HISTORY_SQL
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import non_null_rows_sql, sliding_windows_sql
from eventlens.sources.feeds import LOGINS
from eventlens.sources.tables import read_table

_ATTEMPTS_SQL = non_null_rows_sql("login_events", "user_id", "ts")
_FAILURES_SQL = non_null_rows_sql(
    "login_events", "user_id", "ip", where="event_type = 'fail'"
)


def _triples_sql(attempts: str) -> str:
    """Build two CTEs: ``steps`` (attempts numbered per user) and ``triples`` (three consecutive failures)."""
    return f"""
    steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS step FROM {attempts}),
    triples AS MATERIALIZED (
        SELECT a.user_id, a.ts AS first_fail_ts, c.ts AS last_fail_ts, c.seq AS last_seq, c.step AS last_step,
               c.ts < a.ts + INTERVAL 2 SECOND AS is_burst
        FROM steps a
        JOIN steps b ON b.user_id = a.user_id AND b.step = a.step + 1
        JOIN steps c ON c.user_id = a.user_id AND c.step = a.step + 2
        WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'fail')"""


def _bursts_sql(attempts: str) -> str:
    return f"""
    WITH {_triples_sql(attempts)}
    SELECT user_id, first_fail_ts, last_fail_ts, last_seq, '3 failed logins in a row' AS msg
    FROM triples WHERE is_burst"""


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def login_failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins by one user within two seconds in the raw feed."""
    return replay(
        jobs.login_failure_bursts, spark, data_dir, "login_lines", lateness=None
    ).result("warnings")


def login_failure_bursts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins by one user within two seconds in the archive."""
    return logins.failure_bursts(_read_archive(spark, data_dir))


LOGIN_FAILURE_BURSTS_JOB_SQL = _bursts_sql(well_formed_sql(LOGINS))
LOGIN_FAILURE_BURSTS_HISTORY_SQL = _bursts_sql(_ATTEMPTS_SQL)


def throttled_login_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle burst alerts to one per user every five minutes and count the bursts each alert suppressed."""
    return replay(jobs.throttled_login_alerts, spark, data_dir, "login_lines").result(
        "alerts"
    )


THROTTLED_LOGIN_ALERTS_STREAM_SQL = f"""
    WITH RECURSIVE {_triples_sql(well_formed_sql(LOGINS))},
    bursts AS (SELECT user_id, last_fail_ts AS ts FROM triples WHERE is_burst),
    alerts AS (
        SELECT user_id, min(ts) AS alert_ts FROM bursts GROUP BY user_id
        UNION ALL
        SELECT user_id, min(ts) FROM alerts JOIN bursts USING (user_id)
        WHERE ts >= alert_ts + INTERVAL 5 MINUTE GROUP BY user_id)
    SELECT user_id, alert_ts, count(*) - 1 AS suppressed
    FROM alerts JOIN bursts USING (user_id) WHERE ts >= alert_ts AND ts < alert_ts + INTERVAL 5 MINUTE GROUP BY ALL
"""


def late_logins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's logins that arrive late under a three-second watermark delay."""
    late_df = replay(jobs.late_logins, spark, data_dir, "login_lines").result("late")
    return late_df.select("seq", "user_id", "event_type", "ts", "behind_s")


LATE_LOGINS_STREAM_SQL = f"""
    SELECT seq, user_id, event_type, ts, date_diff('second', ts, max(ts) OVER (ORDER BY seq)) AS behind_s
    FROM {well_formed_sql(LOGINS)} QUALIFY behind_s >= 3
"""


def login_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's overlapping failed-login bursts into attack episodes."""
    return logins.attack_episodes(_read_archive(spark, data_dir))


LOGIN_ATTACK_EPISODES_SQL = f"""
    WITH {_triples_sql(_ATTEMPTS_SQL)},
    bursts AS (
        SELECT user_id, last_step, count(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY last_step) AS episode
        FROM (SELECT *, last_step - lag(last_step) OVER (PARTITION BY user_id ORDER BY last_step) > 2 AS apart
              FROM triples WHERE is_burst))
    SELECT arg_min(seq, step) AS first_seq, user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts,
           count(DISTINCT step) AS failures, count(DISTINCT last_step) AS bursts, count(DISTINCT ip) AS ips
    FROM (SELECT *, last_step - unnest([0, 1, 2]) AS step FROM bursts) JOIN steps USING (user_id, step)
    GROUP BY user_id, episode
"""


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins immediately after three failures and count the purchases that followed."""
    return logins.account_takeovers(
        _read_archive(spark, data_dir), read_table(spark, data_dir, "behavior_events")
    )


ACCOUNT_TAKEOVERS_SQL = f"""
    WITH {_triples_sql(_ATTEMPTS_SQL)}
    SELECT s.seq AS success_seq, s.user_id, s.ip, first_fail_ts, s.ts AS success_ts,
           s.ip IS NOT NULL AND NOT EXISTS (
               FROM steps e WHERE e.user_id = s.user_id AND e.ip = s.ip AND e.event_type = 'success' AND e.step < s.step
           ) AS new_ip,
           (SELECT count(*) FROM behavior_events b
            WHERE b.user_id = s.user_id AND b.behavior = 'buy' AND b.ts >= s.ts AND b.ts < s.ts + INTERVAL 24 HOUR
           ) AS buys_after
    FROM triples t JOIN steps s ON s.user_id = t.user_id AND s.step = t.last_step + 1
    WHERE s.event_type = 'success' AND s.ts < first_fail_ts + INTERVAL 60 SECOND
"""


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins on at least five accounts within ten minutes."""
    return logins.password_spraying(_read_archive(spark, data_dir))


PASSWORD_SPRAYING_SQL = f"""
    SELECT window_end, ip, count(DISTINCT user_id) AS users, count(*) AS failures
    FROM {sliding_windows_sql(_FAILURES_SQL, 600, 60)} GROUP BY window_end, ip HAVING users >= 5
"""


def risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with failed-login bursts, click-fraud warnings or both."""
    return logins.risky_users(
        _read_archive(spark, data_dir), read_table(spark, data_dir, "ad_clicks")
    )


RISKY_USERS_SQL = f"""
    SELECT user_id, coalesce(b.n, 0) AS login_bursts, coalesce(w.n, 0) AS click_warnings,
           greatest(b.latest, w.latest) AS last_alert_ts
    FROM (SELECT user_id, count(*) AS n, max(last_fail_ts) AS latest
          FROM ({LOGIN_FAILURE_BURSTS_HISTORY_SQL}) GROUP BY user_id) b
    FULL JOIN (SELECT user_id, count(*) AS n, max(ts) AS latest
               FROM ({AD_CLICK_BLACKLIST_HISTORY_SQL}) GROUP BY user_id) w USING (user_id)
"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by failed logins from shared IP addresses."""
    return logins.attack_rings(_read_archive(spark, data_dir))


LOGIN_ATTACK_RINGS_SQL = f"""
    WITH RECURSIVE contacts AS MATERIALIZED (SELECT DISTINCT user_id, ip FROM {_FAILURES_SQL}),
    reached AS (
        SELECT ip, min(user_id) AS origin FROM contacts GROUP BY ip
        UNION
        SELECT ip, origin
        FROM (SELECT user_id, min(origin) AS origin FROM reached JOIN contacts USING (ip) GROUP BY user_id)
        JOIN contacts USING (user_id)),
    members AS (
        SELECT user_id, ip, ring_id
        FROM contacts JOIN (SELECT ip, min(origin) AS ring_id FROM reached GROUP BY ip) USING (ip))
    SELECT DISTINCT user_id, ring_id, ring_users, ring_ips
    FROM members JOIN (SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
                       FROM members GROUP BY ring_id) USING (ring_id)
"""
