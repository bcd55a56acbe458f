"""Reconciliation of order payments against payment provider receipts.

Orders are ``(seq, order_id, event_type, tx_id, ts)`` events; any with a transaction id is treated as
a payment. Receipts are ``(seq, tx_id, pay_channel, ts)`` events. Ids are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, nullif, when

from eventlens.analytics.orders import PAY, is_event_type
from eventlens.functions.nulls import known
from eventlens.functions.time import Duration, as_timedelta, seconds_between, utc_day
from eventlens.operators.matching import (
    MERGED_ORDER,
    has_counterpart,
    interval_match,
    match_one_to_one,
    nearest_counterpart,
    tagged_union,
)
from eventlens.operators.skew import find_hot_keys, salted_join
from eventlens.operators.timeline import Timeline

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"

# Maximum time difference between a payment and its receipt, in either direction.
TOLERANCE = "5 seconds"

TRANSACTION_KEYS = ["tx_id"]


def has_transaction_id() -> Column:
    """Check whether ``tx_id`` is neither null nor empty."""
    return col("tx_id") != ""


def describe_matches(matches: DataFrame, *more: Column) -> DataFrame:
    """Flatten the ``left`` (payment) and ``right`` (receipt) structs; a missing side's columns are null.

    Returns ``(tx_id, status, pay_seq, order_id, event_type, pay_ts, receipt_seq, pay_channel, receipt_ts)``.
    """
    status = (
        when(isnull("right"), UNMATCHED_PAY)
        .when(isnull("left"), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )
    return matches.select(
        "tx_id",
        status.alias("status"),
        col("left.seq").alias("pay_seq"),
        "left.order_id",
        "left.event_type",
        col("left.ts").alias("pay_ts"),
        col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        col("right.ts").alias("receipt_ts"),
        *more,
    )


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration | None = TOLERANCE
) -> DataFrame:
    """Match payments and receipts one-to-one, so that each appears exactly once.

    With ``tolerance=None``, match on the transaction id only. The output schema matches ``describe_matches``.
    """
    return describe_matches(
        match_one_to_one(
            _union_payments_and_receipts(orders, receipts), TRANSACTION_KEYS, tolerance
        )
    )


def payment_receipt_pairs(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Full outer join payments and receipts on transaction id, with timestamps within ``tolerance``.

    Unlike ``reconcile``, retries produce multiple rows. The output schema matches ``describe_matches``.
    """
    return describe_matches(
        interval_match(
            _filter_valid_payments(orders),
            receipts.filter(known("ts")),
            TRANSACTION_KEYS,
            tolerance,
        )
    )


def payments_without_receipt(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Find payments with no receipt within ``tolerance``.

    Returns ``(pay_seq, tx_id, order_id, event_type, pay_ts, nearest_receipt_ts)``.
    """
    unmatched = _with_nearest_counterpart(orders, receipts).filter(
        ~col("is_right") & ~has_counterpart(tolerance)
    )
    return unmatched.selectExpr(
        "seq AS pay_seq",
        "tx_id",
        "left.order_id",
        "left.event_type",
        "ts AS pay_ts",
        "nearest_ts AS nearest_receipt_ts",
    )


def receipts_without_payment(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Find receipts with no payment within ``tolerance``: ``(receipt_seq, tx_id, pay_channel, receipt_ts, tx_known)``.

    ``tx_known`` distinguishes a delayed receipt from one whose transaction has no payment at all.
    """
    unmatched = _with_nearest_counterpart(orders, receipts).filter(
        col("is_right") & ~has_counterpart(tolerance)
    )
    return unmatched.selectExpr(
        "seq AS receipt_seq",
        "tx_id",
        "right.pay_channel",
        "ts AS receipt_ts",
        "nearest_ts IS NOT NULL AS tx_known",
    )


def provider_summary(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Count receipts per day and provider, classified by the gap to the nearest payment in whole seconds.

    Returns ``(day, pay_channel, receipts, timely, delayed, unexplained, max_gap_s)``.
    """
    gap_s = col("gap_s")
    tolerance_s = as_timedelta(tolerance).total_seconds()
    return (
        _with_nearest_counterpart(orders, receipts)
        .filter("is_right")
        .withColumn("gap_s", F.abs(seconds_between(col("ts"), col("nearest_ts"))))
        .groupBy(utc_day(col("ts")).alias("day"), "right.pay_channel")
        .agg(
            count("*").alias("receipts"),
            count_if(gap_s <= tolerance_s).alias("timely"),
            count_if(gap_s > tolerance_s).alias("delayed"),
            count_if(gap_s.isNull()).alias("unexplained"),
            F.max(gap_s).alias("max_gap_s"),
        )
    )


def transaction_timeline(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Number each transaction's events: ``(tx_id, step, side, seq, ts, order_id, event_type, pay_channel)``."""
    timeline = Timeline.of(
        _union_payments_and_receipts(orders, receipts.filter(has_transaction_id())),
        TRANSACTION_KEYS,
        MERGED_ORDER,
    )
    side_expr = "if(is_right, 'receipt', 'order') AS side"
    return timeline.numbered("step").rows.selectExpr(
        "tx_id",
        "step",
        side_expr,
        "seq",
        "ts",
        "left.order_id",
        "left.event_type",
        "right.pay_channel",
    )


def order_settlement(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count how many of each paid order's transactions have a receipt, regardless of its timestamp.

    Returns ``(order_id, first_pay_ts, transactions, received, status)``, where the status is
    ``unsettled``, ``settled`` or ``overpaid``.
    """
    payments = orders.filter(is_event_type(PAY) & known("order_id", "ts")).withColumn(
        "tx_id", nullif("tx_id", lit(""))
    )
    attempts = payments.groupBy("order_id", "tx_id").agg(F.min("ts").alias("ts"))
    confirmed_tx_ids = (
        receipts.filter(has_transaction_id())
        .select("tx_id", lit(True).alias("confirmed"))
        .distinct()
    )
    received = col("received")
    return (
        salted_join(
            attempts,
            confirmed_tx_ids,
            TRANSACTION_KEYS,
            find_hot_keys(payments, TRANSACTION_KEYS, ["order_id"]),
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.min("ts").alias("first_pay_ts"),
            count("tx_id").alias("transactions"),
            count("confirmed").alias("received"),
        )
        .withColumn(
            "status",
            when(received == 0, "unsettled")
            .when(received == 1, "settled")
            .otherwise("overpaid"),
        )
    )


def _filter_valid_payments(orders: DataFrame) -> DataFrame:
    return orders.filter(has_transaction_id() & known("ts"))


def _union_payments_and_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    return tagged_union(
        _filter_valid_payments(orders), receipts.filter(known("ts")), TRANSACTION_KEYS
    )


def _with_nearest_counterpart(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    return nearest_counterpart(
        _union_payments_and_receipts(orders, receipts), TRANSACTION_KEYS
    )
