"""Check that approximate queries match exact results within their stated error bounds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length

from eventlens.analytics import audiences, web
from eventlens.operators.membership import build_bloom_filter, might_contain
from eventlens.plans import orders, traffic
from eventlens.plans.sql import views_sql
from eventlens.plans.web import approx_heavy_urls
from tests.helpers import rows_of, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def data(request, data_root, awkward_data):
    return awkward_data if request.param == "awkward" else data_root / request.param


def assert_last_column_is_close(estimated, exact):
    estimated, exact = rows_of(estimated), rows_of(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(actual[-1] - expected[-1]) <= max(0.05 * expected[-1], 2)
        for actual, expected in zip(estimated, exact)
    )


def test_rollup_of_stored_sketches(spark, data):
    sql = f"""
        SELECT CASE WHEN day IS NULL THEN if(category_id IS NULL, 'all', 'category')
                    ELSE if(category_id IS NULL, 'day', 'day_category') END,
               day, category_id, count(*), count(DISTINCT user_id)
        FROM (SELECT *, ts::DATE AS day FROM {views_sql("behavior_events", "user_id", "category_id", "ts")})
        GROUP BY CUBE (day, category_id)"""
    assert_last_column_is_close(
        traffic.visitor_sketch_rollup(spark, str(data)), run_sql(sql, data)
    )


def test_audience_overlap(spark, data):
    views = views_sql("behavior_events", "user_id", "category_id")
    sql = f"SELECT category_id, list(user_id) FROM {views} GROUP BY ALL"
    users = {category: set(ids) for category, ids in rows_of(run_sql(sql, data))}
    result = rows_of(traffic.approx_audience_overlap(spark, str(data)))
    assert [row[:2] for row in result] == [
        (a, b) for a in users for b in users if a < b
    ]
    for a, b, union_estimate, intersection_estimate in result:
        tolerance = max(0.05 * len(users[a] | users[b]), 2)
        assert abs(union_estimate - len(users[a] | users[b])) <= tolerance
        assert abs(intersection_estimate - len(users[a] & users[b])) <= tolerance


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    views = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id",
        "int(id div 300000) AS category_id",
        "'pv' AS behavior",
        "TIMESTAMP_NTZ'2025-03-10' AS ts",
    )
    overlap = audiences.audience_overlap(views).first()
    assert (overlap.either_estimate, overlap.both_estimate) == pytest.approx(
        (400_000, 200_000), rel=0.03
    )
    summaries = audiences.hourly_summaries(views)
    assert summaries.agg(F.max(length("visitors"))).first()[0] < 17_000
    assert audiences.roll_up_summaries(summaries).filter(
        "level = 'all'"
    ).first().uv_estimate == pytest.approx(400_000, rel=0.03)


def test_heavy_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "CASE WHEN id % 1000 < 10 THEN '/in' WHEN id % 1000 < 17 THEN '/out' ELSE string(id) END AS url"
    (heavy_hitter,) = web.heavy_urls(
        spark.range(400_000).selectExpr(url_expr, "TIMESTAMP_NTZ'2025-03-10' AS ts")
    ).collect()
    assert heavy_hitter.url == "/in" and heavy_hitter.cnt_estimate == pytest.approx(
        4_000, abs=400
    )


def test_payment_delay_quantiles(spark, data):
    sql = f"""
        SELECT create_ts::DATE, list_sort(list(date_sub('second', create_ts, pay_ts)))
        FROM ({orders.ORDER_LIFECYCLE_HISTORY_SQL}) WHERE pay_ts >= create_ts GROUP BY ALL"""
    delays = dict(rows_of(run_sql(sql, data)))
    result = rows_of(orders.approx_payment_delay_quantiles(spark, str(data)))
    assert [row[:2] for row in result] == [
        (day, len(values)) for day, values in delays.items()
    ]
    for day, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in [
                delay
                for rank, delay in enumerate(delays[day], 1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            ]


@pytest.mark.parametrize("known", [0, 100_000])
def test_bloom_filter_is_compact_with_few_false_positives_and_no_false_negatives(
    spark, known
):
    bloom_filter = build_bloom_filter(spark.range(0, known * 100, 100), "id")
    result = might_contain(
        spark.range(0, 200_000 * 100, 100), "id", bloom_filter, "found"
    )
    hit_rates = dict(
        result.groupBy(col("id") < known * 100)
        .agg(avg(col("found").cast("int")))
        .collect()
    )
    assert hit_rates.get(True, 1) == 1 and hit_rates[False] < 0.01
    assert bloom_filter.count() <= known / 3
