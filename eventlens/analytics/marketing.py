"""App campaign analytics over ``(user_id, behavior, channel, epoch_ms)`` events. Strings are compared exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from eventlens.functions.nulls import known
from eventlens.functions.time import LAST_EPOCH_SECOND, Duration, from_epoch
from eventlens.operators.markov import removal_effects
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import Timeline
from eventlens.operators.windows import (
    PanedQuery,
    SlidingWindows,
    build_count_query,
    window_count,
)
from eventlens.session import checkpoint

# Funnel steps for a device.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

# The channel and behavior labels on campaign-wide totals; the second means "total count".
TOTAL_CHANNEL = "AppMarketing"
TOTAL_BEHAVIOR = "全部计数"

# The id shared by all devices that opted out of tracking.
OPTED_OUT_DEVICE_ID = "00000000-0000-0000-0000-000000000000"


def has_valid_timestamp() -> Column:
    """Check whether ``epoch_ms`` falls within the years 1970-2099."""
    return known("epoch_ms") & col("epoch_ms").between(
        0, LAST_EPOCH_SECOND * 1000 + 999
    )


def event_time() -> Column:
    """Convert ``epoch_ms`` to a timestamp, or null if it is out of range."""
    return from_epoch(when(has_valid_timestamp(), col("epoch_ms")), "1 millisecond")


def filter_countable_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events with invalid timestamps, and add the event time column ``ts``."""
    countable_events = events.filter(
        has_valid_timestamp() & ~col("behavior").eqNullSafe(UNINSTALL)
    )
    return countable_events.withColumn("ts", event_time())


def campaign_totals(windows: SlidingWindows) -> PanedQuery:
    """Build a query that counts all events per window, labelled to match the per-channel schema."""
    labels = (
        lit(TOTAL_CHANNEL).alias("channel"),
        lit(TOTAL_BEHAVIOR).alias("behavior"),
    )
    return build_count_query([], windows).then(
        lambda counts: counts.select("window_start", "window_end", *labels, "cnt")
    )


def marketing_total(
    events: DataFrame, size: Duration = "1 hour", slide: Duration = "10 seconds"
) -> DataFrame:
    """Return campaign-wide counts per sliding window: ``(window_start, window_end, channel, behavior, cnt)``."""
    return campaign_totals(SlidingWindows(size, slide)).run(
        filter_countable_events(events)
    )


def marketing_by_channel(
    events: DataFrame, size: Duration = "1 hour", slide: Duration = "10 seconds"
) -> DataFrame:
    """Count events per sliding window, channel and behavior: ``(window_start, window_end, channel, behavior, cnt)``."""
    return window_count(
        filter_countable_events(events), ["channel", "behavior"], size, slide
    )


def channel_funnel(events: DataFrame) -> DataFrame:
    """Count distinct devices per channel and funnel step.

    Returns ``(channel, clickers, downloaders, installers, uninstallers, install_rate, uninstall_rate)``.
    """
    steps = {
        "clickers": CLICK,
        "downloaders": DOWNLOAD,
        "installers": INSTALL,
        "uninstallers": UNINSTALL,
    }
    return (
        _tracked(events)
        .groupBy("channel", "user_id")
        .agg(*[bool_or(_is_step(step)).alias(name) for name, step in steps.items()])
        .groupBy("channel")
        .agg(*[count_if(name).alias(name) for name in steps])
        .withColumn("install_rate", try_divide("installers", "clickers"))
        .withColumn("uninstall_rate", try_divide("uninstallers", "installers"))
    )


def install_attribution(events: DataFrame) -> DataFrame:
    """Attribute each device's first install to the last click at or before it, breaking ties by smallest channel.

    Returns ``(user_id, install_ms, channel, click_ms, uninstalled)``.
    """
    installs = _get_first_installs(events)
    last_clicks = (
        skew_aware_join(
            _get_distinct_clicks(events),
            installs,
            ["user_id"],
            row_id="epoch_ms",
            how="inner",
        )
        .filter("epoch_ms <= install_ms")
        .groupBy("user_id")
        .agg(
            F.min(struct(-col("epoch_ms"), "channel"))["channel"].alias("channel"),
            F.max("epoch_ms").alias("click_ms"),
        )
    )
    attributed_installs = installs.join(last_clicks, "user_id", "left")
    return attributed_installs.select(
        "user_id", "install_ms", "channel", "click_ms", "uninstalled"
    )


def channel_removal_effects(events: DataFrame) -> DataFrame:
    """Estimate the share of installs lost if each channel were removed: ``(channel, journeys, removal_effect)``.

    A journey is a device's distinct clicks up to its first install. Unlike last-click attribution, Markov
    attribution also credits the channels that start or continue journeys.
    """
    journeys = checkpoint(
        skew_aware_join(
            _get_distinct_clicks(events),
            _get_first_installs(events),
            ["user_id"],
            row_id="epoch_ms",
        )
        .filter("install_ms IS NULL OR epoch_ms <= install_ms")
        .select(
            "user_id",
            struct("epoch_ms", "channel").alias("click"),
            known("install_ms").alias("success"),
        )
    )
    channel = col("click.channel")
    transitions = (
        Timeline.of(journeys, ["user_id"], ["click"])
        .shifted(channel, next_state=1)
        .rows
    )
    effects = removal_effects(transitions.withColumn("state", channel)).toDF(
        "channel", "removal_effect"
    )
    return (
        journeys.groupBy(channel)
        .agg(count_distinct("user_id").alias("journeys"))
        .join(effects, "channel")
    )


def _is_step(step: str) -> Column:
    return col("behavior") == step


def _tracked(events: DataFrame) -> DataFrame:
    """Keep events with a valid timestamp and a device id that has not opted out of tracking."""
    return events.filter(
        has_valid_timestamp() & (col("user_id") != OPTED_OUT_DEVICE_ID)
    )


def _get_distinct_clicks(events: DataFrame) -> DataFrame:
    return (
        _tracked(events)
        .filter(_is_step(CLICK) & known("channel"))
        .select("user_id", "channel", "epoch_ms")
        .distinct()
    )


def _get_first_installs(events: DataFrame) -> DataFrame:
    """Return each device's first install: ``(user_id, install_ms, uninstalled)``."""
    first_install_ms = F.min(when(_is_step(INSTALL), col("epoch_ms")))
    last_uninstall_ms = F.max(when(_is_step(UNINSTALL), col("epoch_ms")))
    return (
        _tracked(events)
        .filter(_is_step(INSTALL) | _is_step(UNINSTALL))
        .groupBy("user_id")
        .agg(
            first_install_ms.alias("install_ms"),
            coalesce(last_uninstall_ms >= first_install_ms, lit(False)).alias(
                "uninstalled"
            ),
        )
        .filter(known("install_ms"))
    )
