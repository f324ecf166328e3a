"""Exact order statistics without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 1_024


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return the non-null count ``n`` and the values at the given ascending ranks for each key.

    ``ranks`` maps each output column to a SQL expression of ``n`` that gives a 1-based rank.
    Values are counted, then assigned to logarithmic buckets with a relative width of about 0.1%.
    Cumulative counts identify the bucket containing each rank, and only those buckets are sorted.
    """
    value_counts = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count(value_column).alias("copies")
    )
    bucketed = value_counts.withColumn("band", _log_bucket(F.col("value")))
    key_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("band")) - F.col("size"),
            }
        )
    )
    contains_rank = " OR ".join(
        f"({rank}) - below BETWEEN 1 AND size" for rank in ranks.values()
    )
    bucket_key = F.struct(*keys, "band").alias("cell")
    target_buckets = histogram.where(f"n = 0 OR {contains_rank}").select(
        bucket_key, "n", "below"
    )
    candidates = bucketed.select(bucket_key, "value", "copies").join(
        target_buckets, "cell"
    )
    cumulative_count = F.col("below") + F.sum("copies").over(
        Window.partitionBy("cell").orderBy("value")
    )
    ranked = candidates.select(
        "cell.*", "n", "value", cumulative_count.alias("reached")
    )
    agg_exprs = (
        f"min(if(reached >= {rank}, value, NULL)) AS {name}"
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys, "n").agg(*map(F.expr, agg_exprs))


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in ``value``."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def compute_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values for an even count."""
    middle_values = get_values_at_ranks(
        df, keys, value_column, {"low": "(n + 1) DIV 2", "high": "n DIV 2 + 1"}
    )
    return middle_values.selectExpr(*keys, "(low + high) / 2 AS median")


def compute_exact_price_quantiles(
    events: DataFrame, key: str = "category"
) -> DataFrame:
    """Compute the min, max, quartiles and 99th percentile of price per key, without interpolation."""
    percentile_ranks = {
        f"p{percentile}": f"(n * {percentile} + 99) DIV 100"
        for percentile in (25, 50, 75, 99)
    }
    ranks = {"min_price": "1", **percentile_ranks, "max_price": "n"}
    return get_values_at_ranks(events, [key], "price", ranks).withColumnRenamed(
        "n", "priced_events"
    )
