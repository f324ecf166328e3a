"""Data quality checks for the event log: row validation and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.times import time_literal, parse_timestamp
from shoptally.operators.sizing import repartition_if_oversized, scoped_parallelism
from shoptally.schemas import EVENT_COLUMNS, PRICE_RANGE, TIME_RANGE
from shoptally.sources.storage import materialize
from shoptally.sources.tables import AllowedValues


def add_validation_errors(
    events: DataFrame, allowed_values: AllowedValues
) -> DataFrame:
    """Add a ``faults`` column with errors such as ``user_id:missing,price:invalid``, or ``none``."""
    validation_rules = {
        **{name: F.col(name) >= 1 for name in ("id", "user_id", "product_id")},
        **{name: F.col(name).isin(values) for name, values in allowed_values.items()},
        "price": F.col("price").between(*PRICE_RANGE),
        "event_time": F.col("time").between(*map(time_literal, TIME_RANGE)),
    }
    errors = [
        F.when(F.col(name).isNull(), f"{name}:missing")
        .when(validation_rules[name], None)
        .otherwise(f"{name}:invalid")
        for name in EVENT_COLUMNS
    ]
    timestamped = events.withColumn("time", parse_timestamp())
    validated = timestamped.withColumn("faults", F.concat_ws(",", *errors))
    return validated.selectExpr(
        *events.columns, "if(faults = '', 'none', faults) AS faults"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's null count, exact cardinality, top value frequency and string length.

    A single scan counts all (column, value) pairs. To avoid casting to string, each value is stored
    in a slot column for its data type. High-cardinality columns such as ids gain little from partial
    aggregation, so the profile is computed eagerly with a bounded number of rows per task.
    """
    with scoped_parallelism(df):
        return materialize(
            _compute_profile(repartition_if_oversized(df)).repartition(1)
        )


def _compute_profile(df: DataFrame) -> DataFrame:
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])
    slot_by_dtype = {dtype: f"slot_{i}" for i, dtype in enumerate(dtypes)}

    def build_value_struct(index: int, name: str, column_dtype: str) -> Column:
        values = (
            (df[name] if dtype == column_dtype else F.lit(None).cast(dtype)).alias(slot)
            for dtype, slot in slot_by_dtype.items()
        )
        return F.struct(F.lit(index).alias("index"), *values)

    value_structs = F.array(
        *(build_value_struct(index, *column) for index, column in enumerate(df.dtypes))
    )
    value_counts = (
        df.select(F.inline(value_structs))
        .groupBy("index", *slot_by_dtype.values())
        .count()
    )
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1)
    padded_counts = value_counts.unionByName(
        column_indexes.selectExpr("int(id) AS index"), allowMissingColumns=True
    )
    is_not_null = F.expr(
        " OR ".join(f"{slot} IS NOT NULL" for slot in slot_by_dtype.values())
    )
    column_name = F.get(F.lit(df.columns), "index").alias("column_name")
    return (
        padded_counts.withColumn("filled", is_not_null)
        .groupBy(column_name)
        .agg(
            F.expr("coalesce(sum(count), 0) AS total_rows"),
            F.expr("coalesce(sum(if(filled, 0, count)), 0) AS null_rows"),
            F.expr("count_if(filled) AS distinct_values"),
            F.expr("max(if(filled, count, 0)) AS top_value_rows"),
            F.max(F.length(slot_by_dtype["string"])).alias("max_length"),
        )
    )
