"""ML models, each trained on the earlier part of its table and applied to the later part."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptally.models.cart_purchase import score_carts
from shoptally.models.forecast import forecast_days
from shoptally.models.recommendations import recommend
from shoptally.models.run_time import predict_latest_runs
from shoptally.models.segments import segment_users
from shoptally.models.unusual_users import score_users, drop_anomalous_users
from shoptally.operators.rollup import compute_dimension_rollups
from shoptally.operators.trends import count_daily_events
from shoptally.schemas import TIME_RANGE
from shoptally.sources.tables import read_allowed_values, read_table

# The log's last quarter is the holdout period for the cart model and the recommender.
LAST_QUARTER = datetime(2024, 10, 1)
FORECAST_WEEKS = 4


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity."""
    return segment_users(read_table(spark, data_dir, "event_log"))


def cart_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each cart in the last quarter."""
    return score_carts(read_table(spark, data_dir, "event_log"), LAST_QUARTER)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products to each user active before the last quarter."""
    return recommend(read_table(spark, data_dir, "event_log"), LAST_QUARTER)


def daily_events_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily event forecast per allowed country on the log's last four full weeks."""
    start, end = (timestamp.date() for timestamp in TIME_RANGE)
    countries = read_allowed_values(spark, data_dir)["country"]
    events = read_table(spark, data_dir, "event_log")
    daily_counts = count_daily_events(events, countries, start, end - timedelta(days=1))
    return forecast_days(daily_counts, end - timedelta(weeks=FORECAST_WEEKS))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each directory's latest run."""
    return predict_latest_runs(read_table(spark, data_dir, "run_ledger"))


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural anomaly scores for the users in the event log."""
    return score_users(read_table(spark, data_dir, "event_log"))


def rollup_ordinary_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both rollups, excluding bots and shared accounts flagged as anomalous."""
    return compute_dimension_rollups(
        drop_anomalous_users(read_table(spark, data_dir, "event_log"))
    )


def unusual_app_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for app users, relative to typical behaviour in the app."""
    return score_users(read_table(spark, data_dir, "app_events"))
