"""Predict a run's duration from its input size, mode and settings."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.runs import KNOWN_MODES, PARTITIONS_PER_CORE, get_int_setting
from shoptally.operators.run_audits import filter_timed_runs
from shoptally.operators.skew import LookupTable
from shoptally.schemas import PARALLELISM_SETTING
from shoptally.sources.storage import materialize

# Input sizes are normalised by this row count to keep the polynomial terms well conditioned.
_TYPICAL_ROWS = 1e8
_LARGEST_EXPONENT = 700.0

# Regression terms over the logarithms of size, cores and shuffle partitions. Null terms become 0.
_TERMS = (
    "size",
    "size * size",
    "cores",
    "cores * cores",
    "size * cores",
    "partitions - cores",
    "cores IS NULL",
    *(f"lower(run_mode) = '{mode}'" for mode in KNOWN_MODES),
)


def predict_latest_runs(ledger: DataFrame) -> DataFrame:
    """Hold out the latest runs of each directory and predict their duration from all other runs.

    The model is linear in log space, since run time grows in proportion to the row count and falls
    with a power of the core count. It is fitted in a single pass using the normal equations.
    """
    runs = filter_timed_runs(ledger)
    latest_finish_times = runs.groupBy("results_dir").agg(
        F.max("finished_at").alias("last")
    )
    featurized = materialize(
        _with_features(
            LookupTable(latest_finish_times, ["results_dir"]).join(runs)
        ).selectExpr(
            "run_id", "wall_clock_sec", "features", "finished_at = last AS held_out"
        )
    )
    training = featurized.where("NOT held_out").withColumn(
        "label", F.log("wall_clock_sec")
    )
    held_out = featurized.where("held_out")
    if training.isEmpty():
        return held_out.selectExpr(
            "run_id", "wall_clock_sec", "double(NULL) AS predicted_sec"
        )
    model = LinearRegression(solver="normal", regParam=0.001).fit(training)
    exponent = (
        f"greatest(least(prediction, {_LARGEST_EXPONENT}D), -{_LARGEST_EXPONENT}D)"
    )
    return model.transform(held_out).selectExpr(
        "run_id", "wall_clock_sec", f"exp({exponent}) AS predicted_sec"
    )


def _with_features(runs: DataFrame) -> DataFrame:
    partitions = get_int_setting("spark.sql.shuffle.partitions")
    log_features = runs.withColumns(
        {
            "size": F.log(F.col("total_rows") / _TYPICAL_ROWS),
            "cores": F.log(_infer_cores(partitions)),
            "partitions": F.log(partitions),
        }
    )
    terms = (F.expr(f"coalesce(double({term}), 0D)") for term in _TERMS)
    return log_features.withColumn("features", array_to_vector(F.array(*terms)))


def _infer_cores(partitions: Column) -> Column:
    """Infer a run's core count from the most reliable setting in its record."""
    return F.coalesce(
        get_int_setting(PARALLELISM_SETTING),
        get_int_setting("spark.cores.max"),
        F.regexp_extract("master", r"^local\[([0-9]+)", 1).try_cast("int"),
        F.when(F.col("master") == "local", 1),
        partitions / PARTITIONS_PER_CORE,
    )
