"""Query plans for reconciling payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import payments
from eventlens.jobs.payments import (
    instant_payment_matches,
    reconcile_payments,
    unconfirmed_transactions,
)
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay
from eventlens.plans.sql import non_null_rows_sql
from eventlens.sources.feeds import ORDERS, RECEIPTS
from eventlens.sources.tables import read_table

_PAYMENTS_SQL = non_null_rows_sql("order_events", "ts", where="tx_id <> ''")
_RECEIPTS_SQL = non_null_rows_sql("receipt_events", "ts")
_CLOSE_SQL = "p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND"
_MATCH_COLUMNS_SQL = """
    coalesce(p.tx_id, r.tx_id) AS tx_id,
    CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
         ELSE 'matched' END AS status,
    p.seq AS pay_seq, p.order_id, p.event_type, p.ts AS pay_ts,
    r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts"""


def _one_to_one_sql(
    payment_events: str,
    receipt_events: str,
    match_condition: str,
    time: str = "ts",
    columns: str = "ts",
) -> str:
    """Build a query that greedily matches each transaction's adjacent payments and receipts in ``time`` order."""
    return f"""
    WITH RECURSIVE pays AS MATERIALIZED {payment_events}, receipts AS MATERIALIZED {receipt_events},
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {time}, side, seq) AS step
        FROM (SELECT tx_id, {columns}, 'pay' AS side, seq FROM pays
              UNION ALL SELECT tx_id, {columns}, 'receipt', seq FROM receipts)),
    walk AS (
        SELECT *, NULL::BIGINT AS partner FROM steps WHERE step = 1
        UNION ALL
        SELECT e.*, CASE WHEN w.partner IS NULL AND w.side <> e.side AND {match_condition} THEN w.seq END
        FROM walk w JOIN steps e ON e.tx_id = w.tx_id AND e.step = w.step + 1),
    pairs AS (
        SELECT if(side = 'pay', seq, partner) AS pay, if(side = 'pay', partner, seq) AS receipt
        FROM walk WHERE partner IS NOT NULL)
    SELECT {_MATCH_COLUMNS_SQL}
    FROM pays p LEFT JOIN pairs ON pairs.pay = p.seq FULL JOIN receipts r ON r.seq = pairs.receipt"""


_IN_TIME_SQL = "e.ts <= w.ts + INTERVAL 5 SECOND"


def _read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_events"), read_table(
        spark, data_dir, "receipt_events"
    )


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the raw feeds' payments and receipts one-to-one within five seconds."""
    job = replay(reconcile_payments, spark, data_dir, "order_lines", "receipt_lines")
    return job.result("matched", "unmatched_pays", "unmatched_receipts")


PAYMENT_RECONCILIATION_JOB_SQL = _one_to_one_sql(
    non_null_rows_sql(well_formed_sql(ORDERS), "tx_id"),
    well_formed_sql(RECEIPTS),
    _IN_TIME_SQL,
)


def instant_payment_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw payments and receipts on arrival, expiring pending events based on the slower feed's watermark."""
    job = replay(
        instant_payment_matches, spark, data_dir, "order_lines", "receipt_lines"
    )
    return job.result("matched", "unmatched_pays", "unmatched_receipts").drop(
        "event_type"
    )


_ON_ARRIVAL_SQL = _one_to_one_sql(
    non_null_rows_sql("clocked", "tx_id", where="feed = 1"),
    "(FROM clocked WHERE feed = 2)",
    "(w.ts + INTERVAL 5 SECOND < e.clock) IS NOT TRUE",
    time="received_at",
    columns="ts, received_at, clock",
)

INSTANT_PAYMENT_MATCHES_JOB_SQL = f"""
    WITH clocked AS MATERIALIZED (
        SELECT *, max(ts) FILTER (feed = 1) OVER earlier AS orders_at,
               max(ts) FILTER (feed = 2) OVER earlier AS receipts_at,
               if(orders_at IS NULL OR receipts_at IS NULL, NULL, least(orders_at, receipts_at)) AS clock
        FROM (SELECT 1 AS feed, * FROM {well_formed_sql(ORDERS)}
              UNION ALL BY NAME SELECT 2 AS feed, * FROM {well_formed_sql(RECEIPTS)})
        WINDOW earlier AS (ORDER BY received_at, feed, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (event_type) FROM ({_ON_ARRIVAL_SQL})
"""


def payment_reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived payments and receipts one-to-one within five seconds."""
    return payments.reconcile(*_read_archives(spark, data_dir))


PAYMENT_RECONCILIATION_HISTORY_SQL = _one_to_one_sql(
    _PAYMENTS_SQL, _RECEIPTS_SQL, _IN_TIME_SQL
)


def reconciliation_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived payments and receipts one-to-one by transaction ID, with no time limit."""
    return payments.reconcile(*_read_archives(spark, data_dir), tolerance=None).drop(
        "event_type"
    )


RECONCILIATION_BY_ID_SQL = f"""
    SELECT * EXCLUDE (event_type) FROM ({_one_to_one_sql(_PAYMENTS_SQL, _RECEIPTS_SQL, "true")})
"""


def payment_receipt_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join payments and receipts on transaction ID with a five-second tolerance."""
    return payments.payment_receipt_pairs(*_read_archives(spark, data_dir)).drop(
        "event_type"
    )


PAYMENT_RECEIPT_PAIRS_SQL = f"""
    SELECT * EXCLUDE (event_type)
    FROM (SELECT {_MATCH_COLUMNS_SQL} FROM {_PAYMENTS_SQL} p FULL JOIN {_RECEIPTS_SQL} r ON {_CLOSE_SQL})
"""


def unconfirmed_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feeds' payments and receipts that have no match in the other feed within five seconds."""
    job = replay(
        unconfirmed_transactions, spark, data_dir, "order_lines", "receipt_lines"
    )
    return job.result("unmatched_pays", "unmatched_receipts")


UNCONFIRMED_TRANSACTIONS_STREAM_SQL = f"""
    SELECT {_MATCH_COLUMNS_SQL}
    FROM {non_null_rows_sql(well_formed_sql(ORDERS), "tx_id")} p FULL JOIN {well_formed_sql(RECEIPTS)} r ON {_CLOSE_SQL}
    WHERE p.seq IS NULL OR r.seq IS NULL
"""


def payments_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within five seconds, including the nearest receipt's timestamp."""
    return payments.payments_without_receipt(*_read_archives(spark, data_dir))


PAYMENTS_WITHOUT_RECEIPT_SQL = f"""
    SELECT seq AS pay_seq, tx_id, order_id, event_type, ts AS pay_ts,
           (SELECT r.ts FROM {_RECEIPTS_SQL} r WHERE r.tx_id = p.tx_id
            ORDER BY abs(epoch_us(r.ts) - epoch_us(p.ts)), r.ts LIMIT 1) AS nearest_receipt_ts
    FROM {_PAYMENTS_SQL} p WHERE NOT EXISTS (FROM {_RECEIPTS_SQL} r WHERE {_CLOSE_SQL})
"""


def receipts_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within five seconds, flagging whether the transaction is known."""
    return payments.receipts_without_payment(*_read_archives(spark, data_dir))


RECEIPTS_WITHOUT_PAYMENT_SQL = f"""
    SELECT seq AS receipt_seq, tx_id, pay_channel, ts AS receipt_ts,
           EXISTS (FROM {_PAYMENTS_SQL} p WHERE p.tx_id = r.tx_id) AS tx_known
    FROM {_RECEIPTS_SQL} r WHERE NOT EXISTS (FROM {_PAYMENTS_SQL} p WHERE {_CLOSE_SQL})
"""


def pay_channel_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, delayed and unknown-transaction receipts per day and payment provider."""
    return payments.provider_summary(*_read_archives(spark, data_dir))


PAY_CHANNEL_RECEIPT_SUMMARY_SQL = f"""
    SELECT ts::DATE AS day, pay_channel, count(*) AS receipts, count(*) FILTER (gap <= 5) AS timely,
           count(*) FILTER (gap > 5) AS delayed, count(*) FILTER (gap IS NULL) AS unexplained, max(gap) AS max_gap_s
    FROM (SELECT *, (SELECT min(abs(date_sub('second', p.ts, r.ts)))
                     FROM {_PAYMENTS_SQL} p WHERE p.tx_id = r.tx_id) AS gap
          FROM {_RECEIPTS_SQL} r)
    GROUP BY 1, 2
"""


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union payments and receipts and number each transaction's events chronologically."""
    return payments.transaction_timeline(*_read_archives(spark, data_dir))


TRANSACTION_TIMELINE_SQL = """
    SELECT tx_id, row_number() OVER (PARTITION BY tx_id ORDER BY ts, side, seq) AS step,
           side, seq, ts, order_id, event_type, pay_channel
    FROM (SELECT *, 'order' AS side FROM order_events UNION ALL BY NAME SELECT *, 'receipt' AS side FROM receipt_events)
    WHERE ts IS NOT NULL AND tx_id <> ''
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paid order as unsettled, settled or overpaid by how many of its transactions have a receipt."""
    return payments.order_settlement(*_read_archives(spark, data_dir))


ORDER_SETTLEMENT_SQL = f"""
    SELECT order_id, min(ts) AS first_pay_ts, count(DISTINCT tx_id) FILTER (tx_id <> '') AS transactions,
           count(DISTINCT tx_id) FILTER (tx_id <> '' AND confirmed) AS received,
           CASE received WHEN 0 THEN 'unsettled' WHEN 1 THEN 'settled' ELSE 'overpaid' END AS status
    FROM (SELECT *, tx_id IN (SELECT tx_id FROM receipt_events) AS confirmed
          FROM {non_null_rows_sql("order_events", "order_id", "ts", where="event_type = 'pay'")})
    GROUP BY order_id
"""
