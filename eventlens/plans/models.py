"""ML plans over the archive. Predictive models train on data before ``CUTOFF`` and report actual outcomes after it."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
)
from eventlens.sources.tables import read_table

CUTOFF = "2025-03-08"


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's purchase probability for the two days starting at the cutoff."""
    return propensity.purchase_propensity(
        read_table(spark, data_dir, "behavior_events"), CUTOFF
    )


def click_fraud_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a user with five clicks on an ad will exceed that day's click quota."""
    return click_fraud.early_warning(read_table(spark, data_dir, "ad_clicks"), CUTOFF)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten personalized item recommendations per user."""
    return recommendations.recommend_items(
        read_table(spark, data_dir, "behavior_events"), CUTOFF
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their mix of views, cart additions, favourites and purchases."""
    return segments.visitor_segments(read_table(spark, data_dir, "behavior_events"))


def category_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly page views per category for the cutoff date."""
    return forecast.category_views_forecast(
        read_table(spark, data_dir, "behavior_events"), CUTOFF
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login's deviation from the account's baseline IP addresses, login hours and failure rate."""
    return login_anomalies.login_anomaly_scores(
        read_table(spark, data_dir, "login_events")
    )
