"""Query plans for order lifecycles and payment timeouts."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import orders
from eventlens.jobs import orders as jobs
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import non_null_rows_sql, window_end_sql
from eventlens.sources.feeds import ORDERS
from eventlens.sources.tables import read_table

_FEED_SQL = well_formed_sql(ORDERS)
_ARCHIVE_SQL = non_null_rows_sql("order_events", "order_id", "ts")
_TIMELINESS_SQL = "CASE WHEN pay_ts < create_ts THEN 'pay_before_create' WHEN pay_ts < deadline THEN 'paid' ELSE 'paid_late' END"


def _timeouts_sql(events: str) -> str:
    return f"""
    SELECT c.seq AS create_seq, c.order_id, if(min(p.ts) IS NULL, 'timeout', 'paid') AS status,
           c.ts AS create_ts, min(p.ts) AS pay_ts, c.ts + INTERVAL 15 MINUTE AS deadline
    FROM (FROM {events} WHERE event_type = 'create') c
    LEFT JOIN (FROM {events} WHERE event_type = 'pay') p
      ON p.order_id = c.order_id AND p.ts >= c.ts AND p.ts < c.ts + INTERVAL 15 MINUTE
    GROUP BY c.seq, c.order_id, c.ts"""


def _milestones_sql(events: str) -> str:
    return f"""(
        SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
               min(ts) FILTER (event_type = 'pay') AS pay_ts, create_ts + INTERVAL 15 MINUTE AS deadline
        FROM {events} WHERE event_type IN ('create', 'pay') GROUP BY order_id)"""


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def order_timeouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order created in the raw feed as paid within 15 minutes or timed out."""
    return replay(jobs.order_timeouts, spark, data_dir, "order_lines").result(
        "paid", "timeouts"
    )


def order_timeouts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order created in the archive as paid within 15 minutes or timed out."""
    return orders.order_timeouts(_read_archive(spark, data_dir))


ORDER_TIMEOUTS_JOB_SQL = _timeouts_sql(_FEED_SQL)
ORDER_TIMEOUTS_HISTORY_SQL = _timeouts_sql(_ARCHIVE_SQL)


def order_timeouts_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw feed's orders as paid or timed out, flagging events beyond the one-minute allowed lateness."""
    job = replay(jobs.final_order_timeouts, spark, data_dir, "order_lines")
    outcomes_df = job.result("paid", "timeouts").selectExpr(
        "create_seq AS seq",
        "order_id",
        "'create' AS event_type",
        "create_ts AS ts",
        "status",
        "pay_ts",
        "deadline",
    )
    late_df = job.result("late").selectExpr(
        "seq", "order_id", "event_type", "ts", "'late' AS status"
    )
    return outcomes_df.unionByName(late_df, allowMissingColumns=True)


ORDER_TIMEOUTS_ALLOWED_LATENESS_SQL = f"""
    WITH judged AS MATERIALIZED (
        SELECT *, ts + INTERVAL 60 SECOND < max(ts) OVER (ORDER BY seq) AS is_late FROM {_FEED_SQL})
    SELECT create_seq AS seq, order_id, 'create' AS event_type, create_ts AS ts, status, pay_ts, deadline
    FROM ({_timeouts_sql("(FROM judged WHERE NOT is_late)")})
    UNION ALL SELECT seq, order_id, event_type, ts, 'late', NULL, NULL FROM judged WHERE is_late
"""


def order_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's paid, timeout and correction notices, each with the ``seq`` that triggered it."""
    return replay(jobs.order_notices, spark, data_dir, "order_lines").result(
        "paid", "timed_out"
    )


ORDER_NOTICES_JOB_SQL = f"""
    WITH lines AS MATERIALIZED {_FEED_SQL},
    creates AS (
        SELECT seq AS create_seq, order_id, ts + INTERVAL 15 MINUTE AS deadline,
               (SELECT min(greatest(p.seq, c.seq)) FROM lines p
                WHERE p.event_type = 'pay' AND p.order_id = c.order_id
                  AND p.ts >= c.ts AND p.ts < c.ts + INTERVAL 15 MINUTE) AS paid_seq,
               (SELECT min(greatest(l.seq, c.seq)) FROM lines l WHERE l.ts >= c.ts + INTERVAL 15 MINUTE) AS due_seq
        FROM lines c WHERE event_type = 'create')
    SELECT create_seq, order_id, deadline, 'paid' AS status, paid_seq AS notice_seq,
           coalesce(due_seq < paid_seq, false) AS is_correction
    FROM creates WHERE paid_seq IS NOT NULL
    UNION ALL SELECT create_seq, order_id, deadline, 'timeout', due_seq, false
    FROM creates WHERE paid_seq IS NULL OR due_seq < paid_seq
"""


def order_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw feed's orders into five lifecycle statuses, with a five-minute grace period."""
    return replay(jobs.order_lifecycle, spark, data_dir, "order_lines").result(
        "paid", "alerts"
    )


ORDER_LIFECYCLE_JOB_SQL = f"""
    WITH cases AS (
        SELECT *, coalesce(pay_ts BETWEEN create_ts - INTERVAL 5 MINUTE AND deadline + INTERVAL 5 MINUTE, false) AS tied
        FROM {_milestones_sql(_FEED_SQL)})
    SELECT order_id, {_TIMELINESS_SQL} AS status, create_ts, pay_ts, deadline FROM cases WHERE tied
    UNION ALL SELECT order_id, 'timeout', create_ts, NULL, deadline FROM cases WHERE NOT tied AND create_ts IS NOT NULL
    UNION ALL SELECT order_id, 'pay_without_create', NULL, pay_ts, NULL FROM cases WHERE NOT tied AND pay_ts IS NOT NULL
"""


def order_lifecycle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived order's final status, with no limit on the time between its create and pay events."""
    return orders.order_lifecycle(_read_archive(spark, data_dir))


ORDER_LIFECYCLE_HISTORY_SQL = f"""
    SELECT order_id,
           CASE WHEN create_ts IS NULL THEN 'pay_without_create' WHEN pay_ts IS NULL THEN 'timeout'
                ELSE {_TIMELINESS_SQL} END AS status,
           create_ts, pay_ts, deadline
    FROM {_milestones_sql(_ARCHIVE_SQL)}
"""


def deduplicated_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed's order events."""
    return replay(jobs.deduplicate_orders, spark, data_dir, "order_lines").result(
        "events"
    )


DEDUPLICATED_ORDERS_STREAM_SQL = (
    f"SELECT DISTINCT order_id, event_type, tx_id, ts FROM {_FEED_SQL}"
)


def order_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw feed into the order state table and return each order's current state."""
    return (
        replay(jobs.order_states, spark, data_dir, "order_lines")
        .result("orders")
        .drop("first_seen_ts")
    )


ORDER_STATE_UPSERT_STREAM_SQL = f"""
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts, min(ts) FILTER (event_type = 'pay') AS pay_ts,
           last(event_type ORDER BY ts, seq) AS last_event_type, max(ts) AS last_ts, count(*) AS event_count
    FROM {_FEED_SQL} GROUP BY order_id
"""


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's new orders by payment status and compute the median delay of on-time payments."""
    return orders.payment_summary(_read_archive(spark, data_dir))


ORDER_PAYMENT_SUMMARY_SQL = f"""
    SELECT {window_end_sql(3600, "create_ts")} AS window_end, count(*) AS created,
           count(*) FILTER (delay >= 0 AND delay < 900) AS paid, count(*) FILTER (delay >= 900) AS paid_late,
           count(*) FILTER (delay < 0) AS pay_before_create, count(*) FILTER (delay IS NULL) AS timed_out,
           median(delay) FILTER (delay >= 0 AND delay < 900) AS median_delay_s
    FROM (SELECT create_ts, epoch(pay_ts - create_ts) AS delay FROM {_milestones_sql(_ARCHIVE_SQL)})
    WHERE create_ts IS NOT NULL GROUP BY 1
"""


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.open_orders_backlog(_read_archive(spark, data_dir))


OPEN_ORDERS_BACKLOG_SQL = f"""
    SELECT minute_ts, count(*) AS open_orders
    FROM (SELECT *, date_trunc('minute', create_ts) + to_minutes(unnest(range(16))) AS minute_ts
          FROM {_milestones_sql(_ARCHIVE_SQL)})
    WHERE minute_ts >= create_ts AND minute_ts < least(pay_ts, deadline) GROUP BY minute_ts
"""


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the delay between order creation and payment."""
    return orders.payment_delay_quantiles(_read_archive(spark, data_dir))
