"""Query plans for item popularity and view-to-purchase conversion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens.analytics import items, shopping
from eventlens.jobs import items as jobs
from eventlens.plans.feeds import well_formed_sql
from eventlens.plans.replay import replay, get_table_source
from eventlens.plans.sql import (
    non_null_rows_sql,
    sliding_windows_sql,
    ranking_sql,
    report_sql,
    views_sql,
    window_end_sql,
)
from eventlens.session import scratch_path
from eventlens.sinks.console import write_console
from eventlens.sources.feeds import BEHAVIORS
from eventlens.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw feed's three most viewed items per one-hour window, sliding every five minutes."""
    return replay(jobs.hot_items, spark, data_dir, "behavior_lines").result("ranking")


HOT_ITEMS_JOB_SQL = ranking_sql(
    sliding_windows_sql(views_sql(well_formed_sql(BEHAVIORS)), 3600, 300), "item_id", 3
)


def hot_items_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text leaderboard to storage and the console for each closed window of the raw feed."""
    source = get_table_source(data_dir, "behavior_lines")
    output_dir = scratch_path(spark, "leaderboards")
    job = jobs.hot_items(spark, source, output_dir, reports=True)
    return (
        job.forward("reports", "console", partial(write_console, label="hot items"))
        .finish()
        .result("reports")
    )


_REPORT_LINE_SQL = "concat('top', rank, ': item=', item_id, ' views=', cnt)"

HOT_ITEMS_LEADERBOARD_STREAM_SQL = report_sql(HOT_ITEMS_JOB_SQL, _REPORT_LINE_SQL)


def live_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's leaderboard before and after late views, with the ``seq`` that closed the window."""
    return replay(jobs.live_leaderboard, spark, data_dir, "behavior_lines").result(
        "leaderboards"
    )


_ON_TIME_SQL = "(FROM windowed JOIN closings USING (window_end) WHERE closed_seq IS NULL OR seq < closed_seq)"

LIVE_LEADERBOARD_JOB_SQL = f"""
    WITH lines AS MATERIALIZED {well_formed_sql(BEHAVIORS)},
    windowed AS MATERIALIZED {sliding_windows_sql(views_sql("lines"), 3600, 300)},
    closings AS MATERIALIZED (
        SELECT window_end, (SELECT min(seq) FROM lines WHERE ts > window_end) AS closed_seq
        FROM (SELECT DISTINCT window_end FROM windowed))
    SELECT window_end, closed_seq, at_closing.report AS first_report, at_end.report
    FROM closings JOIN ({report_sql(ranking_sql("windowed", "item_id", 3), _REPORT_LINE_SQL)}) at_end USING (window_end)
    LEFT JOIN ({report_sql(ranking_sql(_ON_TIME_SQL, "item_id", 3), _REPORT_LINE_SQL)}) at_closing USING (window_end)
"""


def hot_items_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's three most viewed items per one-hour window, sliding every five minutes."""
    return items.hot_items(_read_archive(spark, data_dir))


HOT_ITEMS_HISTORY_SQL = ranking_sql(
    sliding_windows_sql(views_sql("behavior_events", "item_id"), 3600, 300),
    "item_id",
    3,
)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the archive's item ranking as one text leaderboard per window."""
    return items.leaderboards(hot_items_history(spark, data_dir))


HOT_ITEMS_REPORT_SQL = report_sql(HOT_ITEMS_HISTORY_SQL, _REPORT_LINE_SQL)


def item_daily_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw feed into the archive's daily view counts per item."""
    job = replay(
        jobs.merge_daily_views,
        spark,
        data_dir,
        "behavior_lines",
        archive=_read_archive(spark, data_dir),
    )
    return job.result("daily_views")


ITEM_DAILY_VIEWS_MERGE_SQL = f"""
    SELECT ts::DATE AS day, item_id, count(*) AS views, max(ts) AS last_view_ts
    FROM (SELECT item_id, ts FROM {views_sql("behavior_events", "item_id", "ts")}
          UNION ALL SELECT item_id, ts FROM {views_sql(well_formed_sql(BEHAVIORS))})
    GROUP BY ALL
"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three items per day and category by distinct visitors."""
    return items.hot_items_by_category(_read_archive(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = f"""
    SELECT day, category_id,
           row_number() OVER (PARTITION BY day, category_id ORDER BY visitors DESC, views DESC, item_id) AS rank,
           item_id, visitors, views
    FROM (SELECT ts::DATE AS day, category_id, item_id, count(DISTINCT user_id) AS visitors, count(*) AS views
          FROM {views_sql("behavior_events", "user_id", "item_id", "category_id", "ts")} GROUP BY ALL)
    QUALIFY rank <= 3
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three items by hour-over-hour increase in views."""
    return items.rising_items(_read_archive(spark, data_dir))


RISING_ITEMS_SQL = f"""
    WITH hourly AS (
        SELECT {window_end_sql(3600)} AS window_end, item_id, count(*) AS views
        FROM {views_sql("behavior_events", "item_id", "ts")} GROUP BY ALL),
    compared AS (
        SELECT later.*, coalesce(earlier.views, 0) AS previous_views, later.views - previous_views AS gain
        FROM hourly later LEFT JOIN hourly earlier
          ON earlier.item_id = later.item_id AND earlier.window_end = later.window_end - INTERVAL 1 HOUR)
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rank,
           item_id, views, previous_views, gain
    FROM compared WHERE gain > 0 QUALIFY rank <= 3
"""


def category_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of item view counts per day and category."""
    return items.category_view_concentration(_read_archive(spark, data_dir))


CATEGORY_VIEW_CONCENTRATION_SQL = f"""
    SELECT day, category_id, sum(x)::BIGINT AS views, n AS item_count, sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
    FROM (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY x) AS i,
                 count(*) OVER (PARTITION BY day, category_id) AS n
          FROM (SELECT ts::DATE AS day, category_id, item_id, count(*) AS x
                FROM {views_sql("behavior_events", "item_id", "ts")} GROUP BY ALL))
    GROUP BY day, category_id, n
"""

_MOVES_SQL = f"""(
    SELECT item_id, next_item_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
    FROM (SELECT item_id, ts, lead(item_id) OVER visit AS next_item_id, lead(ts) OVER visit AS next_ts
          FROM {views_sql("behavior_events", "user_id", "item_id", "ts")}
          WINDOW visit AS (PARTITION BY user_id ORDER BY ts, seq))
    WHERE next_item_id <> item_id AND next_ts <= ts + INTERVAL 30 MINUTE
    GROUP BY item_id, next_item_id)"""


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items most often viewed immediately after each item."""
    return items.items_viewed_next(_read_archive(spark, data_dir))


ITEMS_VIEWED_NEXT_SQL = f"""
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS rank,
           next_item_id, moves, share
    FROM {_MOVES_SQL} QUALIFY rank <= 3
"""


def item_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores over the graph of item-to-item view transitions."""
    return items.item_navigation_rank(_read_archive(spark, data_dir))


ITEM_NAVIGATION_RANK_SQL = f"""
    WITH RECURSIVE moves AS MATERIALIZED {_MOVES_SQL},
    items AS MATERIALIZED (
        SELECT item_id, item_id NOT IN (SELECT item_id FROM moves) AS dead_end, count(*) OVER () AS n
        FROM (SELECT item_id FROM moves UNION SELECT next_item_id FROM moves)),
    scores AS (
        SELECT 0 AS step, item_id, 1 / n AS score FROM items
        UNION ALL
        SELECT step + 1, item_id, 0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
        FROM scores JOIN items USING (item_id)
        LEFT JOIN (SELECT next_item_id AS item_id, sum(score * share) AS inflow
                   FROM scores JOIN moves USING (item_id) GROUP BY next_item_id) USING (item_id)
        WHERE step < 20)
    SELECT item_id, score FROM scores WHERE step = 20
"""


def view_cart_buy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive view, add-to-cart and purchase events for the same user and item."""
    return shopping.view_cart_buy_runs(_read_archive(spark, data_dir))


VIEW_CART_BUY_RUNS_SQL = f"""
    WITH steps AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS step
        FROM {non_null_rows_sql("behavior_events", "user_id", "ts")})
    SELECT b.seq AS buy_seq, b.user_id, b.item_id, v.ts AS view_ts, c.ts AS cart_ts, b.ts AS buy_ts
    FROM steps v
    JOIN steps c ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.step = v.step + 1
    JOIN steps b ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.step = v.step + 2
    WHERE v.behavior = 'pv' AND c.behavior = 'cart' AND b.behavior = 'buy' AND b.ts < v.ts + INTERVAL 15 MINUTE
"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each add-to-cart event as bought within 24 hours or abandoned."""
    return shopping.cart_abandonment(_read_archive(spark, data_dir))


CART_ABANDONMENT_SQL = f"""
    SELECT c.seq AS cart_seq, c.user_id, c.item_id, if(min(b.ts) IS NULL, 'abandoned', 'bought') AS status,
           c.ts AS cart_ts, min(b.ts) AS buy_ts, c.ts + INTERVAL 24 HOUR AS deadline
    FROM {non_null_rows_sql("behavior_events", "user_id", "item_id", "ts", where="behavior = 'cart'")} c
    LEFT JOIN (SELECT * FROM behavior_events WHERE behavior = 'buy') b
      ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.ts AND b.ts < c.ts + INTERVAL 24 HOUR
    GROUP BY c.seq, c.user_id, c.item_id, c.ts
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-item pairs per category at each funnel stage: view, cart or favourite, and purchase."""
    return shopping.purchase_funnel(_read_archive(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH viewed AS (
        SELECT *, min(ts) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category_id) AS viewed_at
        FROM {non_null_rows_sql("behavior_events", "user_id", "item_id", "category_id", "ts")}),
    pairs AS (
        SELECT category_id, min(ts) FILTER (behavior IN ('cart', 'fav') AND ts >= viewed_at) AS chosen_at,
               max(ts) FILTER (behavior = 'buy') AS bought_at
        FROM viewed WHERE viewed_at IS NOT NULL GROUP BY user_id, item_id, category_id)
    SELECT category_id, count(*) AS viewed, count(chosen_at) AS chosen,
           count(*) FILTER (bought_at >= chosen_at) AS bought, bought / count(*) AS conversion
    FROM pairs GROUP BY category_id
"""
