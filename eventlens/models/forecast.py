"""Day-ahead forecast of page views per category and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    expr,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from eventlens.analytics.behaviors import views
from eventlens.functions.time import interval, utc_day, utc_time


def category_views_forecast(
    behaviors: DataFrame,
    day: str,
    decay_days: float = 28.0,
    smoothing: float = 20_000.0,
) -> DataFrame:
    """Forecast the 24 hours of ``day``: ``(category_id, window_end, forecast, actual, day_before)``.

    A forecast is the category's weighted average daily views times the hour's share of its day. That hourly
    profile is smoothed towards the global one, which counts as ``smoothing`` of the category's own views.
    All views before ``day`` are used for training. Their weight decays with age, to a quarter after
    ``decay_days``, but never reaches zero. The last two columns are for evaluation.
    """
    ts = col("ts")
    start = utc_day(utc_time(day)).cast("timestamp_ntz")
    weight = when(
        ts < start, F.pow(1 + date_diff(start, ts) / decay_days, -2)
    ).otherwise(0.0)
    page_views = views(behaviors, "category_id").filter(ts < start + interval("1 day"))
    page_views = page_views.withColumns({"hour": F.hour("ts"), "weight": weight})
    effective_days, global_profile = _fit_hourly_profile(page_views.filter(ts < start))

    counts = struct(
        F.sum("weight").alias("history"),
        count_if(ts >= start).alias("actual"),
        count_if((ts >= start - interval("1 day")) & (ts < start)).alias("day_before"),
    )
    hourly_views = (
        page_views.groupBy("category_id", "hour")
        .agg(counts.alias("counts"), F.min("ts").alias("first_ts"))
        .groupBy("category_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"),
            F.sum("counts.history").alias("all_day"),
            F.min("first_ts").alias("first_ts"),
        )
        .filter(col("first_ts") < start)
        .select("*", posexplode(lit(global_profile)).alias("hour", "shop_share"))
        .withColumns(
            {
                name: expr(f"coalesce(by_hour[hour].{name}, 0)")
                for name in ("history", "actual", "day_before")
            }
        )
    )
    share = (col("history") + smoothing * col("shop_share")) / (
        col("all_day") + smoothing
    )
    window_end = start + (col("hour") + 1) * interval("1 hour")
    forecast = col("all_day") / effective_days * share
    return hourly_views.select(
        "category_id",
        window_end.alias("window_end"),
        forecast.alias("forecast"),
        "actual",
        "day_before",
    )


def _fit_hourly_profile(history: DataFrame) -> tuple[float, list[float]]:
    """Return the effective number of days in the weighted history and each hour's share of its views.

    Days are also weighted by their traffic, so an outage or a day with very few rows has little effect.
    """
    hour_cols = [f"hour_{hour}" for hour in range(24)]
    sums = [
        F.sum(when(col("hour") == hour, col("weight"))).alias(name)
        for hour, name in enumerate(hour_cols)
    ]
    daily = history.groupBy(utc_day(col("ts"))).agg(
        (F.sum("weight") * count("*")).alias("traffic"), *sums
    )
    traffic, *hourly_weights = daily.agg(
        *[zeroifnull(F.sum(name)) for name in ("traffic", *hour_cols)]
    ).first()
    total = sum(hourly_weights)
    if total == 0:
        return 1.0, [1 / 24] * 24
    return total**2 / traffic, [weight / total for weight in hourly_weights]
