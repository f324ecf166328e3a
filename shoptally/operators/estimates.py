"""Approximate aggregations with documented error bounds, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.times import with_event_day
from shoptally.operators.rollup import DIMENSION_KEYS, explode_dimensions

# 2^14 HyperLogLog registers give a 0.8% standard error, so a 5% error is six standard deviations.
SKETCH_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The frequent-items sketch has a count error of at most 3.5 * total rows / number of counters.
_COUNTERS_PER_REPORTED_KEY = 8
_MERGE_SALT_BUCKETS = 256


def approx_rollups(events: DataFrame) -> DataFrame:
    """Compute both rollups with approximate user counts, shuffling sketches instead of user ids."""
    totals = (
        explode_dimensions(events)
        .groupBy(*DIMENSION_KEYS)
        .agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias(
                "approx_users"
            ),
            *money.sum_price_components(),
        )
    )
    return totals.select(
        *DIMENSION_KEYS, "events", "approx_users", money.total().alias("revenue")
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a mergeable user sketch per day and country, excluding null users."""
    return (
        with_event_day(events.where("user_id IS NOT NULL"))
        .groupBy("event_day", "country")
        .agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated users by month and country, by month and by country."""
    monthly = sketches.withColumn("event_month", F.trunc("event_day", "month"))
    keys = ["event_month", "country"]
    grain = """CASE WHEN grouping(country) = 1 THEN 'month'
                    WHEN grouping(event_month) = 1 THEN 'country' ELSE 'month_country' END"""
    merged = monthly.groupingSets([keys, ["event_month"], ["country"]], *keys).agg(
        F.expr(grain).alias("grain"),
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    return merged.select("grain", *keys, "events", "approx_users")


def approx_quantiles(
    events: DataFrame, key: str = "country", percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate price percentiles per key; each is an actual price from the group."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = events.groupBy(key).agg(
        F.count("price").alias("priced_events"),
        F.percentile_approx("price", fractions, QUANTILE_ACCURACY).alias("prices"),
    )
    columns = [
        f"prices[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles.selectExpr(key, "priced_events", *columns)


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find the most frequent values of the id columns, with their estimated row counts.

    Every value in at least ``min_share`` of all rows is reported, and none below half that share.
    The sketch's error bound is deterministic, not probabilistic. Sketches are merged in two stages,
    so that no single task receives one from every input partition.
    """
    top_k = round(2 / min_share)
    num_counters = top_k * _COUNTERS_PER_REPORTED_KEY
    unpivoted = events.unpivot([], list(columns), "column_name", "key_value")
    salted = unpivoted.withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS)
    partial_sketches = salted.groupBy("column_name", "lane").agg(
        F.expr("count(*) AS total"),
        F.expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch"),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.expr("sum(total) AS total"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    estimates = merged.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return estimates.where(
        f"item IS NOT NULL AND count >= {0.75 * min_share}D * total"
    ).selectExpr("column_name", "item AS key_value", "count AS approx_events")


def rollup_from_sample(
    events: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate events and revenue per country from a seeded 1-in-``scale_factor`` random sample."""
    return (
        events.sample(1 / scale_factor, seed)
        .groupBy("country")
        .agg(
            F.expr("count(*) AS sampled_rows"),
            F.expr(f"count(*) * {scale_factor} AS approx_events"),
            F.expr(f"coalesce(sum(price), 0D) * {scale_factor} AS approx_revenue"),
        )
    )
