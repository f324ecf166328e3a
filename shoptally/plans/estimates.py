"""Approximate alternatives to the most expensive exact aggregations."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import estimates
from shoptally.sources.storage import scratch_dir, store
from shoptally.sources.tables import read_table


def approx_rollup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both rollups with exact events and revenue, and distinct users to within 5%."""
    return estimates.approx_rollups(read_table(spark, data_dir, "event_log"))


def approx_users_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per day and country, then merge them into monthly and all-time counts."""
    sketches = estimates.daily_user_sketches(read_table(spark, data_dir, "event_log"))
    return estimates.merge_user_sketches(
        store(sketches, scratch_dir(spark, "user-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per country."""
    return estimates.approx_quantiles(read_table(spark, data_dir, "event_log"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products that account for about 0.2% or more of all events."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "event_log"))


def sampled_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country rollup estimated from a repeatable 10% sample."""
    return estimates.rollup_from_sample(read_table(spark, data_dir, "event_log"))
