"""User profiles built from the behavior, web, ad and login feeds.

Each micro-batch is reduced to partial aggregates per user and viewed category, with overall activity under a null
category. The state store merges these into running totals. Totals never decrease, so the maximum over all updates
is the current value, and a second stage derives each user's profile and top category with max aggregations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when, zeroifnull

from eventlens.analytics.behaviors import BUY, VIEW, is_behavior, views
from eventlens.analytics.logins import failed, is_successful_login
from eventlens.functions.nulls import known
from eventlens.functions.text import INTEGER_PATTERN
from eventlens.sources.feeds import AD_CLICKS, BEHAVIORS, LOGINS, REQUESTS
from eventlens.sources.lines import LineSource
from eventlens.streaming.definition import resumable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job

_COUNT_COLUMNS = ("views", "buys", "requests", "ad_clicks", "failed_logins")
_ACTIVITY_SCHEMA = ", ".join(
    [
        "user_id BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ",
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
    ]
)
_PROFILE_SCHEMA = f"{_ACTIVITY_SCHEMA}, top_category_id INT, last_province STRING, last_login_ip STRING, first_seen_ts TIMESTAMP_NTZ"
_TIMESTAMPED_VALUE_TYPE = "STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT, value: STRING>"
_PARTIAL_AGGREGATE_SCHEMA = (
    f"{_ACTIVITY_SCHEMA}, category_id INT, province {_TIMESTAMPED_VALUE_TYPE}, login_ip {_TIMESTAMPED_VALUE_TYPE}, "
    "first_seen STRUCT<delivery: BIGINT, ts: TIMESTAMP_NTZ>"
)


@resumable
def user_profiles(
    spark: SparkSession,
    behaviors: LineSource,
    requests: LineSource,
    ad_clicks: LineSource,
    logins: LineSource,
    output: str,
) -> Job:
    """Maintain one current profile per user, for looking up the users in an alert or an audience.

    Output: ``profiles (user_id, first_ts, last_ts, views, buys, requests, ad_clicks, failed_logins,
    top_category_id, last_province, last_login_ip, first_seen_ts)``. Each micro-batch upserts the users it
    contains. ``first_seen_ts`` is immutable and determines the user's partition. Requests without a numeric
    user ID are excluded.
    """
    job = Job(spark, output)
    job.read(behaviors, BEHAVIORS, columns=["user_id", "category_id", "behavior"])
    job.read(requests, REQUESTS, columns=["user_id"])
    job.read(ad_clicks, AD_CLICKS, columns=["user_id", "province"])
    job.read(logins, LOGINS, columns=["user_id", "ip", "event_type"])
    table = job.table("profiles", _PROFILE_SCHEMA, ["user_id"], "first_seen_ts")
    return job.relay(
        "tallies",
        _PARTIAL_AGGREGATE_SCHEMA,
        lambda batch: _merge_partial_aggregates(_to_partial_aggregates(batch)),
        [_merge_partial_aggregates, _build_profiles],
        table.write,
    )


def _to_partial_aggregates(batch: MicroBatch) -> DataFrame:
    """Convert events from all feeds to single-event partial aggregates, with nulls in other feeds' columns."""

    def select_metrics(events: DataFrame, **columns: Column) -> DataFrame:
        return events.select(
            "user_id", "ts", *[column.alias(name) for name, column in columns.items()]
        )

    def to_timestamped_value(column_name: str, condition: Column) -> Column:
        return when(
            condition & known(column_name),
            struct("ts", "seq", col(column_name).alias("value")),
        )

    parsed, one = batch.parsed, lit(1)
    is_request = parsed.is_from(REQUESTS.name)
    is_click = parsed.is_from(AD_CLICKS.name)
    request_user_id = parsed.column(REQUESTS.name, "user_id")
    numeric_user_id = when(
        request_user_id.rlike(rf"\A{INTEGER_PATTERN}\z"),
        request_user_id.try_cast("bigint"),
    )
    events = parsed.well_formed().withColumn(
        "user_id", when(is_request, numeric_user_id).otherwise(col("user_id"))
    )
    user_metrics = select_metrics(
        events.filter(known("user_id")),
        views=is_behavior(VIEW).cast("int"),
        buys=is_behavior(BUY).cast("int"),
        requests=when(is_request, one),
        ad_clicks=when(is_click, one),
        province=to_timestamped_value("province", is_click),
        failed_logins=failed().cast("int"),
        login_ip=to_timestamped_value("ip", is_successful_login()),
    )
    category_metrics = select_metrics(
        views(batch.feeds[BEHAVIORS.name]), views=one, category_id=col("category_id")
    )
    first_seen = struct(lit(batch.id).cast("long").alias("delivery"), "ts")
    all_metrics = user_metrics.unionByName(category_metrics, allowMissingColumns=True)
    return all_metrics.withColumns(
        {"first_ts": col("ts"), "last_ts": col("ts"), "first_seen": first_seen}
    )


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("user_id", "category_id").agg(
        *[F.min(name).alias(name) for name in ("first_ts", "first_seen")],
        *[F.max(name).alias(name) for name in ("last_ts", "province", "login_ip")],
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )


def _build_profiles(totals: DataFrame) -> DataFrame:
    # Bitwise NOT breaks ties in favor of the lowest category ID and, unlike negation, cannot overflow.
    top_category = F.max(
        when(
            known("category_id"),
            struct("views", bitwise_not("category_id").alias("inverse")),
        )
    )
    return totals.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[zeroifnull(F.max(name)).alias(name) for name in _COUNT_COLUMNS],
        bitwise_not(top_category["inverse"]).alias("top_category_id"),
        F.max("province")["value"].alias("last_province"),
        F.max("login_ip")["value"].alias("last_login_ip"),
        F.min("first_seen")["ts"].alias("first_seen_ts"),
    )
