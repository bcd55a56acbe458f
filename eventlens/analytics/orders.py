"""Order payment timeout detection over ``(seq, order_id, event_type, tx_id, ts)`` events.

The payment window includes the order's creation time and excludes its deadline.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    median,
    percentile_approx,
    struct,
    when,
)

from eventlens.functions.nulls import known
from eventlens.functions.time import (
    Duration,
    as_timedelta,
    from_epoch,
    interval,
    micros_between,
    seconds_between,
    to_epoch,
)
from eventlens.operators.patterns import followed_by
from eventlens.operators.windows import (
    explode_spans,
    sum_overlapping_spans,
    aggregate_tumbling_windows,
)

CREATE, PAY = "create", "pay"

PAID = "paid"
PAID_LATE = "paid_late"
PAY_BEFORE_CREATE = "pay_before_create"
PAY_WITHOUT_CREATE = "pay_without_create"
TIMEOUT = "timeout"

# Time allowed between order creation and payment.
PAYMENT_TIMEOUT = "15 minutes"


def is_event_type(*event_types: str) -> Column:
    """Check whether an order event's type is one of ``event_types``."""
    return col("event_type").isin(*event_types)


def order_timeouts(orders: DataFrame, timeout: Duration = PAYMENT_TIMEOUT) -> DataFrame:
    """Classify each ``create`` event as ``paid`` or ``timeout``, using the ``describe_timeouts`` schema.

    Duplicate create events are evaluated independently, and a payment without a create event produces no row.
    """
    events = orders.filter(known("order_id", "ts"))
    return describe_timeouts(
        followed_by(
            events, ["order_id"], is_event_type(CREATE), is_event_type(PAY), timeout
        )
    )


def describe_timeouts(creates: DataFrame) -> DataFrame:
    """Project the ``followed_by`` output to ``(create_seq, order_id, status, create_ts, pay_ts, deadline)``."""
    return creates.select(
        col("seq").alias("create_seq"),
        "order_id",
        when(known("followed_ts"), PAID).otherwise(TIMEOUT).alias("status"),
        col("ts").alias("create_ts"),
        col("followed_ts").alias("pay_ts"),
        "deadline",
    )


def paid_notices(creates: DataFrame) -> DataFrame:
    """Emit a notice per create event with a ``followed_seq``, as a correction if ``timeout_notices`` also emits one.

    Returns ``(create_seq, order_id, deadline, status, notice_seq, is_correction)``.
    """
    return _build_notices(
        creates.filter(known("followed_seq")), PAID, "followed_seq", _timed_out_first()
    )


def timeout_notices(creates: DataFrame, end_of_input: bool) -> DataFrame:
    """Emit a notice per create event whose deadline was reached (at ``reached_seq``) before it was known to be paid.

    If ``end_of_input`` is set, all other unpaid create events also get one. The schema matches ``paid_notices``.
    """
    is_timed_out = _timed_out_first() | (lit(end_of_input) & isnull("followed_seq"))
    return _build_notices(
        creates.filter(is_timed_out), TIMEOUT, "reached_seq", lit(False)
    )


def _build_notices(
    creates: DataFrame, status: str, trigger_seq_col: str, is_correction: Column
) -> DataFrame:
    notice_cols = {
        "status": lit(status),
        "notice_seq": _known_at_seq(trigger_seq_col),
        "is_correction": is_correction,
    }
    return creates.withColumns(notice_cols).select(
        col("seq").alias("create_seq"), "order_id", "deadline", *notice_cols
    )


def _known_at_seq(trigger_seq_col: str) -> Column:
    """Return the greater of the create event's ``seq`` and ``trigger_seq_col``, or null if the latter is null."""
    return when(known(trigger_seq_col), greatest("seq", trigger_seq_col))


def _timed_out_first() -> Column:
    return coalesce(
        _known_at_seq("reached_seq") < _known_at_seq("followed_seq"),
        known("reached_seq"),
    )


def milestones(orders: DataFrame) -> DataFrame:
    """Return the earliest create and pay times of each order that has either: ``(order_id, create_ts, pay_ts)``."""
    return (
        orders.filter(known("order_id", "ts") & is_event_type(CREATE, PAY))
        .groupBy("order_id")
        .agg(*_milestone_aggs())
    )


def order_lifecycle(
    orders: DataFrame,
    timeout: Duration = PAYMENT_TIMEOUT,
    grace: Duration | None = None,
) -> DataFrame:
    """Classify each order's milestones as one of five statuses: ``(order_id, status, create_ts, pay_ts, deadline)``.

    A payment more than ``grace`` before creation or after the deadline is left unmatched: the order is
    then reported twice, as ``timeout`` and as ``pay_without_create``. ``grace=None`` always matches the two.
    """
    return classify_milestones(milestones(orders), timeout, grace)


def classify_milestones(
    order_milestones: DataFrame, timeout: Duration, grace: Duration | None
) -> DataFrame:
    """Derive the ``order_lifecycle`` result from precomputed ``milestones``. Extra columns are passed through."""
    extra_cols = order_milestones.drop("order_id", "create_ts", "pay_ts").columns
    create_ts = col("create_ts")
    pay_ts = col("pay_ts")
    deadline = create_ts + interval(timeout)
    if grace is not None:
        is_outside_grace = ~pay_ts.between(
            create_ts - interval(grace), deadline + interval(grace)
        )
        split_rows = array(
            struct(create_ts, lit(None).alias("pay_ts")),
            struct(lit(None).alias("create_ts"), pay_ts),
        )
        matched_row = array(struct(create_ts, pay_ts))
        order_milestones = order_milestones.select(
            "order_id",
            *extra_cols,
            inline(when(is_outside_grace, split_rows).otherwise(matched_row)),
        )
    status = (
        when(create_ts.isNull(), PAY_WITHOUT_CREATE)
        .when(pay_ts.isNull(), TIMEOUT)
        .when(pay_ts < create_ts, PAY_BEFORE_CREATE)
        .when(pay_ts < deadline, PAID)
        .otherwise(PAID_LATE)
    )
    return order_milestones.select(
        "order_id",
        status.alias("status"),
        create_ts,
        pay_ts,
        deadline.alias("deadline"),
        *extra_cols,
    )


def order_states(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a table or stream of events into the current state of each order.

    Returns ``(order_id, create_ts, pay_ts, last_event_type, last_ts, event_count)`` followed by ``extra_aggs``.
    """
    return orders.groupBy("order_id").agg(
        *_milestone_aggs(),
        F.max(struct("ts", "seq", "event_type"))["event_type"].alias("last_event_type"),
        F.max("ts").alias("last_ts"),
        count("*").alias("event_count"),
        *extra_aggs,
    )


def payment_summary(
    orders: DataFrame, timeout: Duration = PAYMENT_TIMEOUT, size: Duration = "1 hour"
) -> DataFrame:
    """Count orders by status per creation-time window, with the median delay of on-time payments.

    The exact median keeps one counter per distinct delay, so its state is bounded by the timeout.
    Returns ``(window_end, created, paid, paid_late, pay_before_create, timed_out, median_delay_s)``.
    """
    status = col("status")
    delay_s = micros_between(col("ts"), col("pay_ts")) / 1e6
    outcomes = {
        "paid": PAID,
        "paid_late": PAID_LATE,
        "pay_before_create": PAY_BEFORE_CREATE,
        "timed_out": TIMEOUT,
    }
    return aggregate_tumbling_windows(
        order_lifecycle(orders, timeout).withColumnRenamed("create_ts", "ts"),
        [],
        size,
        count("*").alias("created"),
        *[
            count_if(status == outcome).alias(name)
            for name, outcome in outcomes.items()
        ],
        median(when(status == PAID, delay_s)).alias("median_delay_s"),
    )


def payment_delay_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of the create-to-pay delay in seconds: ``(day, paid_orders, p50_s, p90_s, p99_s)``.

    Each is an observed delay with a relative rank error of at most ``1 / accuracy``. Late payments are included.
    """
    delay_s = seconds_between(col("create_ts"), col("pay_ts"))
    return (
        milestones(orders)
        .filter("pay_ts >= create_ts")
        .groupBy(col("create_ts").cast("date").alias("day"))
        .agg(
            count("*").alias("paid_orders"),
            percentile_approx(delay_s, [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "day", "paid_orders", "at[0] AS p50_s", "at[1] AS p90_s", "at[2] AS p99_s"
        )
    )


def open_orders_backlog(
    orders: DataFrame,
    timeout: Duration = PAYMENT_TIMEOUT,
    sample_interval: Duration = "1 minute",
) -> DataFrame:
    """Count orders awaiting payment at the start of each interval, omitting zeros: ``(minute_ts, open_orders)``."""

    def get_previous_sample_index(ts: Column) -> Column:
        return to_epoch(ts - interval(timedelta(microseconds=1)), sample_interval)

    open_ts = col("create_ts")
    close_ts = least("pay_ts", open_ts + interval(timeout))
    spans = (
        milestones(orders)
        .filter(known("create_ts"))
        .groupBy(
            (get_previous_sample_index(open_ts) + 1).alias("first"),
            get_previous_sample_index(close_ts).alias("last"),
        )
        .agg(count("*").alias("cnt"))
    )
    max_span_length = max(
        ceil(as_timedelta(timeout) / as_timedelta(sample_interval)), 1
    )
    samples = explode_spans(sum_overlapping_spans(spans, [], max_span_length))
    return samples.select(
        from_epoch(col("number"), sample_interval).alias("minute_ts"),
        col("cnt").alias("open_orders"),
    )


def _milestone_aggs() -> list[Column]:
    return [
        F.min(when(is_event_type(event_type), col("ts"))).alias(f"{event_type}_ts")
        for event_type in (CREATE, PAY)
    ]
