"""Tests for model accuracy on held-out days and for data leakage from those days."""

from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col

from eventlens.analytics.ads import accepted_clicks
from eventlens.analytics.behaviors import ALL_BEHAVIORS
from eventlens.functions.time import utc_time
from eventlens.models.click_fraud import early_warning
from eventlens.models.forecast import category_views_forecast
from eventlens.models.login_anomalies import login_anomaly_scores
from eventlens.models.propensity import purchase_propensity
from eventlens.models.recommendations import recommend_items
from eventlens.models.segments import visitor_segments
from eventlens.plans.models import CUTOFF
from eventlens.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows, at, create_df


@pytest.fixture(scope="module")
def data(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def behaviors(spark, data):
    return read_table(spark, data, "behavior_events")


def before_cutoff():
    return col("ts") < utc_time(CUTOFF)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_purchase_propensity(behaviors, data):
    result = purchase_propensity(behaviors, CUTOFF)
    expected_sql = f"""
        SELECT user_id, bool_or(behavior = 'buy' AND ts >= '{CUTOFF}' AND ts < DATE '{CUTOFF}' + 2) AS bought
        FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND behavior IN {ALL_BEHAVIORS}
        GROUP BY user_id HAVING min(ts) < '{CUTOFF}'"""
    assert_matches_sql(result.drop("score"), expected_sql, data)
    scored_pdf = result.toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and area_under_roc(scored_pdf.score, scored_pdf.bought) >= 0.75
    )
    result_without_holdout = purchase_propensity(
        behaviors.where(before_cutoff()), CUTOFF
    )
    assert_rows(result_without_holdout.drop("bought"), result.drop("bought"))


def test_click_fraud_early_warning(spark, data_root):
    data = data_root / "sf0.1"
    clicks = read_table(spark, data, "ad_clicks")
    result = early_warning(clicks, CUTOFF)
    expected_sql = f"""
        SELECT user_id, ad_id, ts::DATE AS day, count(*) > 50 AS over_quota FROM ad_clicks
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts >= '{CUTOFF}' GROUP BY ALL HAVING count(*) >= 5"""
    assert_matches_sql(result.drop("score"), expected_sql, data)
    scored_pdf = result.toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and area_under_roc(scored_pdf.score, scored_pdf.over_quota) >= 0.9
    )
    truncated_df = clicks.where(before_cutoff()).unionByName(
        accepted_clicks(clicks.where(~before_cutoff()), limit=5)
    )
    assert_rows(
        early_warning(truncated_df, CUTOFF).drop("over_quota"),
        result.drop("over_quota"),
    )


def test_propensity_falls_back_to_base_rate_for_single_class_labels(spark):
    views = create_df(
        spark,
        [(user, user, 1, 1, "pv", datetime(2025, 3, 1)) for user in (1, 2)],
        "behavior_events",
    )
    assert_rows(
        purchase_propensity(views, CUTOFF), [(1, 0.25, False), (2, 0.25, False)]
    )


def test_recommendations_outperform_popularity_baseline(behaviors):
    user_items = defaultdict(set)
    holdout_pairs = set()
    for row in (
        behaviors.dropna(subset=["user_id", "item_id", "ts"])
        .where(col("behavior").isin(*ALL_BEHAVIORS))
        .collect()
    ):
        if row.ts < datetime.fromisoformat(CUTOFF):
            user_items[row.user_id].add(row.item_id)
        else:
            holdout_pairs.add((row.user_id, row.item_id))
    popularity = Counter(item for seen in user_items.values() for item in seen)
    ranked = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        (user, item)
        for user, seen in user_items.items()
        for item in [item for item in ranked if item not in seen][:10]
    }

    recommended = {
        (row.user_id, row.item_id)
        for row in recommend_items(behaviors, CUTOFF).collect()
    }
    assert Counter(user for user, _ in recommended) == Counter(
        user for user, _ in baseline
    )
    assert all(
        item in popularity and item not in user_items[user]
        for user, item in recommended
    )
    assert len(recommended & holdout_pairs) >= 2 * len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, whole_or_split_keys):
    category = {item: (None, 1, 2, 2)[item % 4] for item in range(1, 31)}
    user_items = {
        user: {item for item in category if (item * user) % 7 < 1 + item % 3}
        for user in range(1, 20)
    }
    user_items |= {20: set(category) - {4, 9}, 21: {3}}
    rows = [
        (0, user, item, category[item], "pv", datetime(2025, 3, 1))
        for user in user_items
        for item in user_items[user]
    ]
    popularity = Counter(row[2] for row in rows)

    def score(user: int, item: int) -> float:
        same_category = [
            other for other in category if category[other] == category[item]
        ]
        return popularity[item] * (
            len(user_items[user].intersection(same_category))
            / sum(popularity[other] for other in same_category)
            + 10 / len(rows)
        )

    expected = [
        (user, rank, item, score(user, item))
        for user, seen in user_items.items()
        for rank, item in enumerate(
            sorted(set(category) - seen, key=lambda item: (-score(user, item), item))[
                :4
            ],
            1,
        )
    ]
    assert_rows(
        recommend_items(
            create_df(spark, rows + rows[:9], "behavior_events"), CUTOFF, n=4
        ),
        expected,
    )


def test_segments_explain_most_of_the_variance(behaviors, data):
    result = visitor_segments(behaviors)
    share_exprs = ", ".join(
        f"avg((behavior = '{code}')::INT) AS {code}_share"
        for code in ("cart", "fav", "buy")
    )
    expected_sql = f"""
        SELECT user_id, {share_exprs} FROM behavior_events
        WHERE user_id IS NOT NULL AND behavior IN {ALL_BEHAVIORS} GROUP BY user_id"""
    assert_matches_sql(result.drop("segment"), expected_sql, data)
    features_pdf = result.toPandas().drop(columns="user_id").set_index("segment")
    within_cluster_sse = (
        (features_pdf - features_pdf.groupby("segment").transform("mean")) ** 2
    ).values.sum()
    assert set(features_pdf.index) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.4 * ((features_pdf - features_pdf.mean()) ** 2).values.sum()
    )


def test_identical_users_share_one_segment(spark):
    views = create_df(
        spark, [(user, user, 1, 1, "pv", None) for user in range(3)], "behavior_events"
    )
    assert_rows(visitor_segments(views).select("segment").distinct(), [(0,)])


def test_forecast_outperforms_previous_day_baseline(behaviors, data):
    result = category_views_forecast(behaviors, CUTOFF)
    expected_sql = f"""
        SELECT category_id, start + INTERVAL 1 HOUR AS window_end, count(*) FILTER (hour = start) AS actual,
               count(*) FILTER (hour = start - INTERVAL 1 DAY) AS day_before
        FROM (SELECT category_id, date_trunc('hour', ts) AS hour,
                     TIMESTAMP '{CUTOFF}' + to_hours(unnest(range(24))) AS start
              FROM behavior_events WHERE behavior = 'pv' AND category_id IS NOT NULL)
        GROUP BY category_id, start HAVING min(hour) < '{CUTOFF}'"""
    assert_matches_sql(result.drop("forecast"), expected_sql, data)
    pdf = result.toPandas()
    assert (pdf.forecast >= 0).all()
    assert ((pdf.forecast - pdf.actual) ** 2).sum() <= 0.6 * (
        (pdf.day_before - pdf.actual) ** 2
    ).sum()
    result_without_holdout = category_views_forecast(
        behaviors.where(before_cutoff()), CUTOFF
    )
    assert_rows(result_without_holdout.drop("actual"), result.drop("actual"))


def test_forecast_trains_on_full_history(spark):
    old_views = [
        (0, 1, 1, 7, "pv", at(-days_ago * 86_400 + 9 * 3600))
        for days_ago in range(31, 61)
        for _ in range(10)
    ]
    forecast = category_views_forecast(
        create_df(spark, old_views, "behavior_events"), "2025-03-10"
    )
    assert_rows(
        forecast.where("forecast > 0").select("window_end", "forecast"),
        [(at(10 * 3600), 10.0)],
    )


def test_logins_deviating_from_account_baseline_score_highest(
    spark, whole_or_split_keys
):
    # A synthetic account that logs in from the same IP every morning, then is attacked at night.
    home_ip = "192.0.2.1"
    attacker_ip = "198.51.100.9"
    day_seconds = 86_400
    baseline = [
        (seq, 1, home_ip, "success", at(seq * day_seconds + 9 * 3600))
        for seq in range(30)
    ]
    failures = [
        (seq, 1, attacker_ip, "fail", at(30 * day_seconds + seq))
        for seq in range(30, 50)
    ]
    edge_cases = [
        (50, 1, attacker_ip, "success", at(30 * day_seconds + 60)),
        (51, 2, None, None, at(0)),
        (52, None, home_ip, "fail", at(0)),
    ]
    scores = {
        row.seq: row
        for row in login_anomaly_scores(
            create_df(spark, baseline + failures + edge_cases, "login_events")
        ).collect()
    }
    assert set(scores) == set(range(52))
    assert all(scores[seq].score == pytest.approx(0) for seq in (*range(30), 51))
    assert (
        min(
            scores[30].address_surprise,
            scores[30].hour_surprise,
            scores[30].failure_surprise,
        )
        > 3
    )
    assert scores[50].address_surprise == scores[30].address_surprise
