"""Generate a deterministic synthetic event log in which each row is a pure function of its id."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.times import from_epoch_seconds, datetime_to_epoch_seconds
from shoptally.schemas import (
    CATEGORIES,
    COUNTRIES,
    EVENT_TYPES,
    PRICE_RANGE,
    TIME_RANGE,
)
from shoptally.sources.tables import AllowedValues

# Inclusive integer sampling range per column. Prices are in cents and times in epoch seconds.
SAMPLING_RANGES = {
    "user_id": (1, 1_000_000),
    "product_id": (1, 100_000),
    "price": tuple(round(100 * bound) for bound in PRICE_RANGE),
    "event_time": tuple(datetime_to_epoch_seconds(bound) for bound in TIME_RANGE),
}
DOCUMENTED_VALUES: AllowedValues = {
    "event_type": list(EVENT_TYPES),
    "category": list(CATEGORIES),
    "country": list(COUNTRIES),
}

_MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 2_000_000


def compute_partition_count(num_rows: int) -> int:
    """Return the partition count for ``num_rows`` events, independent of cluster size.

    Partition count and size grow together until each partition holds about 128 MB of CSV.
    """
    return max(
        1,
        math.ceil(math.sqrt(num_rows / _MIN_PARTITION_ROWS)),
        math.ceil(num_rows / MAX_PARTITION_ROWS),
    )


def generate_synthetic_events(
    spark: SparkSession,
    num_rows: int,
    allowed_values: AllowedValues = DOCUMENTED_VALUES,
    seed: int = 0,
    first_id: int = 1,
) -> DataFrame:
    """Generate ``num_rows`` events with consecutive ids and independent, uniform values.

    Each value is derived from a hash of the seed, column name and id. Unlike ``rand``, this gives
    the same rows regardless of task retries, cluster or partitioning.
    """

    def sample_uniform(column: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(f"{seed}:{column}"), "id"), F.lit(high - low + 1))
            + low
        )

    def sample_categorical(column: str) -> Column:
        values = allowed_values[column]
        if not values:
            raise ValueError(f"no allowed values for {column}")
        return F.get(
            F.lit(values), sample_uniform(column, 0, len(values) - 1).cast("int")
        ).alias(column)

    sampled = {
        column: sample_uniform(column, *bounds)
        for column, bounds in SAMPLING_RANGES.items()
    }
    return spark.range(
        first_id, first_id + num_rows, numPartitions=compute_partition_count(num_rows)
    ).select(
        "id",
        sampled["user_id"].alias("user_id"),
        sample_categorical("event_type"),
        sampled["product_id"].alias("product_id"),
        sample_categorical("category"),
        (sampled["price"] / 100).alias("price"),
        sample_categorical("country"),
        _format_timestamp(sampled["event_time"]).alias("event_time"),
    )


def _format_timestamp(epoch_seconds: Column) -> Column:
    """Format as yyyy-MM-ddTHH:mm:ss with a cast, as ``date_format`` uses the session time zone."""
    return F.overlay(from_epoch_seconds(epoch_seconds).cast("string"), F.lit("T"), 11)
