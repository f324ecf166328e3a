"""Checks of how far events deviate from the uniform distribution of the synthetic log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.money import split_price
from shoptally.functions.times import to_epoch_seconds, parse_timestamp
from shoptally.schemas import PRICE_RANGE
from shoptally.sources.synthetic import SAMPLING_RANGES
from shoptally.sources.tables import AllowedValues

_RANGE_BUCKET_LABELS = [f"{bucket}/10" for bucket in range(1, 11)]
# These precede a column's valid buckets and are empty under uniform sampling.
_INVALID_BUCKET_LABELS = ["missing", "outside"]


def check_uniformity(events: DataFrame, allowed: AllowedValues) -> DataFrame:
    """Compare event counts per column and bucket against a uniform distribution.

    There is one bucket per allowed value and ten equal-width buckets per sampling range. Nulls
    count as ``missing`` and all other values as ``outside``, so both ``events`` and
    ``expected_events`` sum to the row count for each column. ``deviations`` is the z-score under
    uniform sampling, or null where the variance is zero. On synthetic events this validates the
    generator; on real events it shows what a benchmark does not capture.
    """
    numeric_cols = {
        "user_id": F.col("user_id"),
        "product_id": F.col("product_id"),
        "price": F.when(F.col("price").between(*PRICE_RANGE), split_price()["cents"]),
        "event_time": to_epoch_seconds(parse_timestamp()),
    }
    labels = {**allowed, **dict.fromkeys(numeric_cols, _RANGE_BUCKET_LABELS)}
    bucket_indices = {
        name: F.array_position(_string_array(allowed[name]), F.col(name))
        for name in allowed
    }
    bucket_indices |= {
        name: _range_bucket(f"{name}_number", *SAMPLING_RANGES[name])
        for name in numeric_cols
    }
    with_numeric = events.withColumns(
        {f"{name}_number": value for name, value in numeric_cols.items()}
    )
    bucketed = with_numeric.withColumns(
        {
            name: F.nvl2(name, F.zeroifnull(index) + 1, F.lit(0))
            for name, index in bucket_indices.items()
        }
    )
    observed = bucketed.unpivot([], list(labels), "column_name", "place")
    combined = observed.unionByName(
        _build_all_buckets(events, labels), allowMissingColumns=True
    )
    counts = combined.groupBy("column_name", "place").agg(
        F.expr("count_if(listed IS NULL) AS events"),
        F.expr(f"place >= {len(_INVALID_BUCKET_LABELS)} AS drawn"),
    )

    window = Window.partitionBy("column_name")
    probability = F.when(
        F.col("drawn"), 1 / F.count_if("drawn").over(window)
    ).otherwise(0.0)
    label_arrays = F.array(
        *(
            _string_array(_INVALID_BUCKET_LABELS + valid_labels)
            for valid_labels in labels.values()
        )
    )
    label_map = F.map_from_arrays(F.lit(list(labels)), label_arrays)
    with_expected = counts.withColumns(
        {
            "bucket": label_map[F.col("column_name")][F.col("place")],
            "chance": probability,
            "expected_events": probability * F.sum("events").over(window),
        }
    )
    return with_expected.selectExpr(
        "column_name",
        "bucket",
        "events",
        "expected_events",
        "try_divide(events - expected_events, sqrt(expected_events * (1 - chance))) AS deviations",
    )


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _range_bucket(column: str, low: int, high: int) -> Column:
    """Return a value's equal-width bucket (1-10) in ``[low, high]``, or null if out of range."""
    bucket = F.expr(f"({column} - {low}L) * 10 DIV {high - low + 1} + 1")
    return F.when(F.col(column).between(low, high), bucket)


def _build_all_buckets(events: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Build a ``listed`` placeholder row per column and bucket so empty buckets are reported."""
    max_indices = (
        F.lit(len(_INVALID_BUCKET_LABELS + valid_labels) - 1).alias(name)
        for name, valid_labels in labels.items()
    )
    single_row = events.sparkSession.range(1, numPartitions=1).select(*max_indices)
    return single_row.unpivot([], list(labels), "column_name", "last").selectExpr(
        "column_name", "explode(sequence(0L, last)) AS place", "true AS listed"
    )
