"""Payment timeout detection and order state tracking for the order feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from eventlens.analytics import orders
from eventlens.analytics.orders import (
    CREATE,
    PAID,
    PAID_LATE,
    PAY,
    PAY_BEFORE_CREATE,
    PAY_WITHOUT_CREATE,
    PAYMENT_TIMEOUT,
    TIMEOUT,
    is_event_type,
)
from eventlens.functions.nulls import known
from eventlens.functions.ranges import TimeRanges
from eventlens.functions.time import Duration, as_timedelta, interval, utc_time
from eventlens.operators.arrivals import add_followed_seq, add_reached_seq
from eventlens.session import cached, checkpoint
from eventlens.sinks.folders import BatchStateStore
from eventlens.sinks.upserts import DELETED
from eventlens.sources.feeds import ORDERS
from eventlens.sources.lines import LineSource
from eventlens.streaming.definition import resumable
from eventlens.streaming.duplicates import deduplicate_events
from eventlens.streaming.intake import END_OF_TIME, MicroBatch, get_event_time_ranges
from eventlens.streaming.job import Job
from eventlens.streaming.ordering import (
    RuleEvaluator,
    Rule,
    apply_rule,
    route_by_status,
)
from eventlens.streaming.rules import followed_by_rule

_OUTCOME_SCHEMA = "order_id BIGINT, status STRING, create_ts TIMESTAMP_NTZ, pay_ts TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ"
_CREATE_OUTCOME_SCHEMA = f"create_seq BIGINT, {_OUTCOME_SCHEMA}"
_NOTICE_SCHEMA = (
    "create_seq BIGINT, order_id BIGINT, deadline TIMESTAMP_NTZ, status STRING, "
    "notice_seq BIGINT, is_correction BOOLEAN"
)
_ORDER_EVENT_SCHEMA = "seq BIGINT, order_id BIGINT, event_type STRING, ts TIMESTAMP_NTZ"
_MILESTONES_SCHEMA = "order_id BIGINT, create_ts TIMESTAMP_NTZ, pay_ts TIMESTAMP_NTZ"
_STATE_COLUMNS = ("order_id", "create_ts", "pay_ts", "ts")


@resumable
def order_timeouts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    timeout: Duration = PAYMENT_TIMEOUT,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Emit each created order when it is paid, or when event time reaches its deadline.

    Outputs: ``paid`` and ``timeouts``, both ``(create_seq, order_id, status, create_ts, pay_ts, deadline)``.
    A late-arriving payment that met the deadline moves its order from ``timeouts`` to ``paid``.
    """
    job = Job(spark, output, lateness, max_lead).read(source, ORDERS)
    paid_table, timeouts_table = (
        job.table(name, _CREATE_OUTCOME_SCHEMA, ["create_seq"], "create_ts")
        for name in ("paid", "timeouts")
    )
    rule = followed_by_rule(
        ["order_id"], is_event_type(CREATE), is_event_type(PAY), timeout
    )
    publish = route_by_status(
        orders.describe_timeouts, (paid_table, [PAID]), (timeouts_table, [TIMEOUT])
    )
    return apply_rule(job, "orders", rule, _select_create_and_pay_events, publish)


@resumable
def final_order_timeouts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    timeout: Duration = PAYMENT_TIMEOUT,
    wait: Duration = "60 seconds",
    max_lead: Duration | None = None,
) -> Job:
    """Emit one final outcome per created order, after a fixed watermark delay for late events.

    Outputs: append-only ``paid`` and ``timeouts``, with the same schema as in ``order_timeouts``, and ``late``
    for events more than ``wait`` behind the latest event time seen so far. An event is evicted once no
    on-time event can affect it, so the state covers only ``timeout`` plus ``wait`` of the feed.
    """
    job = Job(spark, output, max_lead=max_lead)
    job.read(source, ORDERS, is_late=col("ts") + interval(wait) < col("clock"))
    sinks = {
        status: job.folder(name, _CREATE_OUTCOME_SCHEMA)
        for status, name in ((PAID, "paid"), (TIMEOUT, "timeouts"))
    }
    state_store = BatchStateStore(job.internal / "open_events", _ORDER_EVENT_SCHEMA)
    rule = followed_by_rule(
        ["order_id"], is_event_type(CREATE), is_event_type(PAY), timeout
    )

    def emit_final_outcomes(batch: MicroBatch) -> None:
        events = _select_create_and_pay_events(batch).unionByName(
            state_store.read(before=batch.id)
        )
        watermark = utc_time(batch.clock) - interval(wait)
        is_final = col("settled_at") <= watermark
        with cached(rule.outcomes(events)) as creates:
            final_outcomes = orders.describe_timeouts(creates.filter(is_final))
            for status, sink in sinks.items():
                sink.write(final_outcomes.filter(col("status") == status), batch.id)
            unexpired_payments = events.filter(
                is_event_type(PAY) & (col("ts") >= watermark)
            )
            state_store.write(
                creates.filter(~is_final)
                .select(*events.columns)
                .union(unexpired_payments),
                batch.id,
            )

    return job.step(emit_final_outcomes, on_clock=True)


@resumable
def order_notices(
    spark: SparkSession,
    source: LineSource,
    output: str,
    timeout: Duration = PAYMENT_TIMEOUT,
) -> Job:
    """Emit a notice as soon as an order is paid or times out, and a correction if a late event invalidates a timeout.

    Outputs: append-only ``paid`` and ``timed_out``, both ``(create_seq, order_id, deadline, status,
    notice_seq, is_correction)``. ``notice_seq`` identifies the triggering event, or is null at end of input.
    """
    job = Job(spark, output).read(source, ORDERS, in_order=True)
    paid_sink, timeout_sink = (
        job.folder(name, _NOTICE_SCHEMA) for name in ("paid", "timed_out")
    )
    payment_state = job.memory("pays", None, "ts")
    unpaid_state = job.memory("unpaid_creates", ["order_id", "seq"], "ts")
    columns = ["seq", "order_id", "ts"]
    timeout_delta = as_timedelta(timeout)

    def load_candidates(
        batch: MicroBatch, new_creates: DataFrame, new_payments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return create events that may need a notice, flagged with ``had_timeout``, and their candidate payments."""
        creates = new_creates.withColumn("had_timeout", lit(False))
        if not unpaid_state.batch_ids(batch.id):
            return creates, new_payments
        due_creates = unpaid_state.read(
            batch.id,
            TimeRanges.covering(
                [(batch.previous_clock - timeout_delta, batch.clock - timeout_delta)]
            ),
        )
        payable_creates = unpaid_state.read(
            batch.id,
            batch.times.widened(earlier=timeout_delta),
            like=new_payments.select("order_id"),
        )
        earlier_payments = payment_state.read(
            batch.id,
            batch.times.widened(later=timeout_delta),
            like=new_creates.select("order_id"),
        )
        had_timeout = col("ts") <= utc_time(batch.previous_clock - timeout_delta)
        creates = creates.union(
            due_creates.union(payable_creates)
            .distinct()
            .withColumn("had_timeout", had_timeout)
        )
        return checkpoint(creates), checkpoint(new_payments.union(earlier_payments))

    def emit_notices(batch: MicroBatch) -> None:
        new_creates, new_payments = (
            batch.events.filter(is_event_type(event_type)).select(*columns)
            for event_type in (CREATE, PAY)
        )
        creates = add_followed_seq(
            *load_candidates(batch, new_creates, new_payments), ["order_id"], timeout
        )
        creates = checkpoint(
            creates.withColumn("deadline", col("ts") + interval(timeout))
        )
        # Represent all earlier events with one sentinel row that holds the previous clock and sorts first.
        sentinel = spark.range(1).select(
            utc_time(batch.previous_clock).alias("ts"), lit(-(2**63)).alias("seq")
        )
        arrivals = batch.events.select("ts", "seq").union(sentinel)
        with cached(
            add_reached_seq(creates, "deadline", arrivals, row_id="seq")
        ) as outcomes:
            paid_sink.write(orders.paid_notices(outcomes), batch.id)
            is_end_of_input = batch.clock == END_OF_TIME
            timeout_sink.write(
                orders.timeout_notices(
                    outcomes.filter(~col("had_timeout")), is_end_of_input
                ),
                batch.id,
            )
            unpaid_state.write(
                outcomes.select(*columns, known("followed_seq").alias(DELETED)),
                batch.id,
            )
        payment_state.write(new_payments, batch.id)

    return job.step(emit_notices, on_clock=True)


@resumable
def order_lifecycle(
    spark: SparkSession,
    source: LineSource,
    output: str,
    timeout: Duration = PAYMENT_TIMEOUT,
    grace: Duration = "5 minutes",
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Classify each order into one of five outcomes, including late, early and orphan payments.

    Outputs: ``paid`` for the statuses ``paid`` and ``pay_before_create``, and ``alerts`` for the other three, both
    ``(order_id, status, create_ts, pay_ts, deadline)``.

    An unmatched create or payment is emitted once ``grace`` has passed, and corrected if its counterpart arrives
    late. Duplicates may arrive at any time, so the state store keeps each order's earliest create and pay times.
    """
    job = Job(spark, output, lateness, max_lead).read(source, ORDERS)
    paid_table, alerts_table = (
        job.table(
            name, _OUTCOME_SCHEMA, ["order_id", "status"], "coalesce(create_ts, pay_ts)"
        )
        for name in ("paid", "alerts")
    )
    is_unmatched = ~known("create_ts", "pay_ts")
    expires_at = coalesce("deadline", "pay_ts") + interval(grace)
    timing_columns = {
        "settled_at": when(is_unmatched, expires_at).otherwise(
            greatest("create_ts", "pay_ts")
        ),
        "waits": is_unmatched,
    }

    def classify_orders(states: DataFrame) -> DataFrame:
        return orders.classify_milestones(states, timeout, grace).withColumns(
            timing_columns
        )

    # Each update carries the order's full state, so no events need to be recovered from previous outcomes.
    rule = Rule(
        ["order_id"],
        ["status"],
        "0 seconds",
        classify_orders,
        lambda previous: previous.select(*_STATE_COLUMNS).limit(0),
    )
    routes = (paid_table, [PAID, PAY_BEFORE_CREATE]), (
        alerts_table,
        [PAID_LATE, TIMEOUT, PAY_WITHOUT_CREATE],
    )
    evaluator = RuleEvaluator(
        job,
        "orders",
        rule,
        route_by_status(lambda outcomes: outcomes, *routes),
        patience=lateness,
    )

    def publish(updates: DataFrame, batch_id: int) -> None:
        states = checkpoint(updates)
        clock = states.agg(F.max("clock")).first()[0]
        changed_orders = states.filter(known("order_id"))
        evaluator.update(
            MicroBatch(batch_id, {}, get_event_time_ranges(changed_orders), clock),
            changed_orders.select(*_STATE_COLUMNS),
        )

    schema = f"{_MILESTONES_SCHEMA}, delivery BIGINT, clock TIMESTAMP_NTZ"
    return job.relay(
        "milestones",
        schema,
        _get_batch_milestones,
        [_merge_milestones],
        publish,
        on_clock=True,
    )


@resumable
def deduplicate_orders(
    spark: SparkSession,
    source: LineSource,
    output: str,
    lateness: Duration | None = None,
    max_lead: Duration | None = None,
) -> Job:
    """Deduplicate order events, writing each one once regardless of redeliveries.

    Output: ``events (order_id, event_type, tx_id, ts)``. Parsed values are compared, not raw lines. A
    ``lateness`` limit bounds the state; older events then go to ``late``, whether or not they are duplicates.
    """
    job = Job(spark, output, lateness, max_lead).read(source, ORDERS)
    return deduplicate_events(
        job,
        job.folder(
            "events",
            "order_id BIGINT, event_type STRING, tx_id STRING, ts TIMESTAMP_NTZ",
        ),
    )


@resumable
def order_states(spark: SparkSession, source: LineSource, output: str) -> Job:
    """Maintain a table with the current state of every order.

    Output: ``orders (order_id, create_ts, pay_ts, last_event_type, last_ts, event_count, first_seen_ts)``. Each
    micro-batch upserts the orders it changed. ``first_seen_ts`` is immutable and determines the order's partition.
    """
    job = Job(spark, output).read(source, ORDERS)
    summary_schema = "last_event_type STRING, last_ts TIMESTAMP_NTZ, event_count BIGINT"
    table = job.table(
        "orders",
        f"{_MILESTONES_SCHEMA}, {summary_schema}, first_seen_ts TIMESTAMP_NTZ",
        ["order_id"],
        "first_seen_ts",
    )
    return job.relay(
        "states",
        f"{_ORDER_EVENT_SCHEMA}, delivery BIGINT",
        lambda batch: batch.events.withColumn("delivery", lit(batch.id).cast("long")),
        [
            lambda events: orders.order_states(
                events, _first_seen_ts(col("ts")).alias("first_seen_ts")
            )
        ],
        table.write,
    )


def _select_create_and_pay_events(batch: MicroBatch) -> DataFrame:
    return batch.events.filter(is_event_type(CREATE, PAY)).select(
        "seq", "order_id", "event_type", "ts"
    )


def _get_batch_milestones(batch: MicroBatch) -> DataFrame:
    """Return each order's earliest create and pay times in the batch, plus a clock row with a null ``order_id``."""
    clock_row = batch.events.sparkSession.range(1, numPartitions=1).select(
        utc_time(batch.clock).alias("clock")
    )
    milestones = orders.milestones(batch.events).withColumn(
        "delivery", lit(batch.id).cast("long")
    )
    return milestones.unionByName(clock_row, allowMissingColumns=True)


def _merge_milestones(milestones: DataFrame) -> DataFrame:
    return milestones.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"),
        F.min("pay_ts").alias("pay_ts"),
        _first_seen_ts(least("create_ts", "pay_ts")).alias("ts"),
        F.max("clock").alias("clock"),
    )


def _first_seen_ts(ts: Column) -> Column:
    """Return the earliest ``ts`` in the order's first ``delivery``, a stable timestamp for locating its rows."""
    return F.min(struct("delivery", ts.alias("ts")))["ts"]
