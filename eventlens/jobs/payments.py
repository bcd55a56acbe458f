"""Reconciliation of the order feed with the payment providers' receipt feed."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics.payments import (
    MATCHED,
    TOLERANCE,
    TRANSACTION_KEYS,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    describe_matches,
    has_transaction_id,
)
from eventlens.functions.nulls import known
from eventlens.functions.time import Duration
from eventlens.operators.matching import tagged_union
from eventlens.sources.feeds import ORDERS, RECEIPTS
from eventlens.sources.lines import LineSource
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.ordering import Publisher, apply_rule, route_by_status
from eventlens.streaming.rendezvous import ArrivalOrderMatcher
from eventlens.streaming.rules import no_counterpart_rule, one_to_one_rule

_MATCH_SCHEMA = (
    "tx_id STRING, status STRING, pay_seq BIGINT, order_id BIGINT, event_type STRING, pay_ts TIMESTAMP_NTZ, "
    "receipt_seq BIGINT, pay_channel STRING, receipt_ts TIMESTAMP_NTZ"
)


@resumable
def reconcile_payments(
    spark: SparkSession,
    orders: LineSource,
    receipts: LineSource,
    output: str,
    tolerance: Duration = TOLERANCE,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Match payments and receipts one-to-one, and report unmatched rows on either side.

    Outputs: ``matched``, ``unmatched_pays`` and ``unmatched_receipts``, which together hold every payment
    and receipt once. A match is emitted as soon as both sides have arrived. A row is only marked unmatched
    when both feeds have passed its ``tolerance``, so a stalled provider causes no false alerts. The row moves
    to ``matched`` if its counterpart arrives late.
    """
    job = (
        Job(spark, output, lateness, max_lead)
        .read(orders, ORDERS)
        .read(receipts, RECEIPTS)
    )
    publish = _route_results(
        job,
        matched=MATCHED,
        unmatched_pays=UNMATCHED_PAY,
        unmatched_receipts=UNMATCHED_RECEIPT,
    )
    return apply_rule(
        job,
        "transactions",
        one_to_one_rule(TRANSACTION_KEYS, tolerance),
        _select_payments_and_receipts,
        publish,
    )


@resumable
def unconfirmed_transactions(
    spark: SparkSession,
    orders: LineSource,
    receipts: LineSource,
    output: str,
    tolerance: Duration = TOLERANCE,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Alert on payments and receipts that have no counterpart within ``tolerance``.

    Outputs: ``unmatched_pays`` and ``unmatched_receipts``. Unlike in ``reconcile_payments``, one row may
    match several, so a duplicate delivery raises no alert.
    """
    job = (
        Job(spark, output, lateness, max_lead)
        .read(orders, ORDERS)
        .read(receipts, RECEIPTS)
    )
    publish = _route_results(
        job, unmatched_pays=UNMATCHED_PAY, unmatched_receipts=UNMATCHED_RECEIPT
    )
    return apply_rule(
        job,
        "transactions",
        no_counterpart_rule(TRANSACTION_KEYS, tolerance),
        _select_payments_and_receipts,
        publish,
    )


@resumable
def instant_payment_matches(
    spark: SparkSession,
    orders: LineSource,
    receipts: LineSource,
    output: str,
    patience: Duration = TOLERANCE,
) -> Job:
    """Match a payment and its receipt as soon as both have arrived, regardless of their event times.

    Outputs: as in ``reconcile_payments``. A payment or receipt stays pending until the slower feed is more than
    ``patience`` past it, or until another row from the same feed and transaction replaces it. Events are
    processed in ``received_at`` order, which must be non-decreasing across each feed's batches.
    """
    job = (
        Job(spark, output)
        .read(orders, ORDERS, in_order=True)
        .read(receipts, RECEIPTS, in_order=True)
    )
    publish = _route_results(
        job,
        matched=MATCHED,
        unmatched_pays=UNMATCHED_PAY,
        unmatched_receipts=UNMATCHED_RECEIPT,
    )
    matcher = ArrivalOrderMatcher(
        job, TRANSACTION_KEYS, known("right") | has_transaction_id(), patience, publish
    )

    def match_batch(batch: MicroBatch) -> None:
        sides = (
            batch.feeds[feed.name].select("seq", "received_at", *feed.columns)
            for feed in (ORDERS, RECEIPTS)
        )
        matcher.update(batch, tagged_union(*sides, TRANSACTION_KEYS))

    return job.step(match_batch, on_clock=True)


def _select_payments_and_receipts(batch: MicroBatch) -> DataFrame:
    """Return the tagged union of the order feed's payment events and all receipts."""
    orders, receipts = (
        batch.feeds[feed.name].select("seq", *feed.columns)
        for feed in (ORDERS, RECEIPTS)
    )
    return tagged_union(orders.filter(has_transaction_id()), receipts, TRANSACTION_KEYS)


def _route_results(job: Job, **status_by_table: str) -> Publisher:
    keys = ["pay_seq", "receipt_seq"]
    time_expr = "coalesce(pay_ts, receipt_ts)"
    return route_by_status(
        describe_matches,
        *[
            (job.table(name, _MATCH_SCHEMA, keys, time_expr), [status_by_table[name]])
            for name in status_by_table
        ]
    )
