"""Web access log analytics over ``(seq, ip, user_id, ts, method, url)`` requests. All request types are counted."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, inline

from eventlens.functions.nulls import known
from eventlens.functions.time import Duration
from eventlens.operators.ranking import most_frequent, ranking_report, top_n
from eventlens.operators.windows import SlidingWindows, aggregate_tumbling_windows


def hot_urls(
    requests: DataFrame,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    n: int = 5,
) -> DataFrame:
    """Return the top ``n`` URLs by request count per sliding window: ``(window_end, rank, url, cnt)``."""
    return most_frequent("url", SlidingWindows(size, slide), n).run(requests)


def leaderboards(ranking: DataFrame) -> DataFrame:
    """Format a ``hot_urls`` ranking as one text report per window: ``(window_end, report)``."""
    return ranking_report(ranking, "url", "top%d: url=%s requests=%d")


def busiest_addresses(
    requests: DataFrame, size: Duration = "10 minutes", n: int = 5
) -> DataFrame:
    """Return the top ``n`` IP addresses by request count per tumbling window.

    Many distinct URLs suggest a crawler; few suggest a gateway or a reload loop.
    Returns ``(window_end, rank, ip, requests, urls, share)``.
    """
    count_exprs = (count("*").alias("requests"), count_distinct("url").alias("urls"))
    ip_counts = aggregate_tumbling_windows(
        requests.filter(known("ip")), ["ip"], size, *count_exprs
    )
    window_totals = ip_counts.groupBy("window_end").agg(
        F.sum("requests").alias("total")
    )
    ranked = top_n(ip_counts, ["window_end"], [desc("requests"), "ip"], n).join(
        window_totals, "window_end"
    )
    return ranked.selectExpr(
        "window_end", "rank", "ip", "requests", "urls", "requests / total AS share"
    )


def heavy_urls(
    requests: DataFrame,
    size: Duration = "1 hour",
    share: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Find heavy-hitter URLs with at least ``share`` of a window's requests: ``(window_end, url, cnt_estimate, total)``.

    A frequent-items sketch bounds memory use and shuffle size regardless of URL cardinality. Estimates are off by
    at most ``error`` of the total, so no heavy hitter is missed and no URL below ``share - 2 * error`` is returned.
    """
    if not 0 < 2 * error < share:
        raise ValueError(
            f"error must be positive and below half the share, got {error} and {share}"
        )
    k = ceil(1 / (share - 2 * error))
    max_items_tracked = ceil(3.5 / error)
    top_urls = aggregate_tumbling_windows(
        requests,
        [],
        size,
        count("*").alias("total"),
        expr(f"approx_top_k(url, {k}, {max_items_tracked})").alias("top"),
    )
    candidates = top_urls.select(
        "window_end", inline("top").alias("url", "cnt_estimate"), "total"
    )
    return candidates.filter(col("cnt_estimate") >= (share - error) * col("total"))
