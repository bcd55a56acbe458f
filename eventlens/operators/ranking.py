"""Top-N rankings per group and per sliding window, and text reports of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
)

from eventlens.functions.time import format_time
from eventlens.operators.windows import (
    PanedQuery,
    SlidingWindows,
    explode_spans,
    sum_overlapping_spans,
)

_SHORT_RANGE_THRESHOLD = 16


def top_n(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark keeps each task's top ``n`` before the shuffle, so no single task receives all of a large group.
    This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(f"rank <= {n}").withColumn("rank", expr("bigint(rank)"))


def most_frequent(key: str, windows: SlidingWindows, n: int) -> PanedQuery:
    """Build a query for the top ``n`` keys by event count in each window: ``(window_end, rank, key, cnt)``."""
    return PanedQuery(
        windows,
        [key],
        lambda panes: top_n_per_window(windows.spans(panes), key, windows, n),
    )


def top_n_per_window(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Rank spans ``(key, first, last, cnt)`` as ``(window_end, rank, key, cnt)``, breaking ties by ascending key.

    A key's count is constant over spans of consecutive windows, and a key outranked by ``n`` others with an
    identical span cannot be in the top ``n`` of any of those windows. Only ``n`` rows per span are therefore
    exploded to windows, regardless of key cardinality. Long spans are rarely identical, so they are split
    into aligned tiles that match across keys.
    """
    rank_order = [desc("cnt"), key]
    span_totals = sum_overlapping_spans(spans, [key], windows.overlap)
    if windows.overlap > _SHORT_RANGE_THRESHOLD:
        span_totals = _split_into_aligned_tiles(span_totals, windows.overlap)
    candidates = top_n(span_totals, ["first", "last"], rank_order, n).drop("rank")
    ranked = top_n(explode_spans(candidates), ["number"], rank_order, n)
    return windows.bounds(ranked).select("window_end", "rank", key, "cnt")


def _split_into_aligned_tiles(spans: DataFrame, max_length: int) -> DataFrame:
    """Split each span into the fewest dyadic tiles, whose width is a power of two that divides their start.

    Among the tiles of a given width that fit in the span, only the first and last can lack a sibling to
    merge with into a tile of twice the width.
    """
    low = "(first + pmod(-first, _width))"
    high = "(last + 1 - pmod(last + 1, _width))"
    return (
        spans.withColumn(
            "_width",
            explode(lit([1 << power for power in range(max_length.bit_length())])),
        )
        .filter(f"{low} < {high}")
        .selectExpr(
            "*", f"stack(2, {low}, {low}, {high}, {high} - _width) AS (_edge, _start)"
        )
        .filter("_edge % (2 * _width) != 0")
        .selectExpr(
            "* EXCEPT (first, last, _width, _edge, _start)",
            "_start AS first",
            "_start + _width - 1 AS last",
        )
    )


def ranking_report(ranking: DataFrame, key: str, line_format: str) -> DataFrame:
    """Format one text leaderboard per window: ``(window_end, report)``.

    ``line_format`` is a printf pattern that takes the rank, the key and the count.
    """
    entry = struct("rank", format_string(line_format, "rank", key, "cnt").alias("line"))
    header = concat(lit("window end: "), format_time(col("window_end")))
    report = concat_ws(
        "\n", header, sort_array(collect_list(entry))["line"], lit("=" * 32)
    )
    return ranking.groupBy("window_end").agg(report.alias("report"))
