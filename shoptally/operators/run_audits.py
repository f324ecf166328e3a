"""Data quality checks and performance statistics for the run ledger."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shoptally.functions.runs import (
    recommended_partitions,
    mode_column,
    get_setting,
    get_int_setting,
)
from shoptally.functions.text import count_text, money_text
from shoptally.operators.quantiles import compute_medians
from shoptally.operators.reconcile import (
    COMPARED_MEASURES,
    REVENUE_TOLERANCE,
    summarize_run_comparison,
)
from shoptally.operators.run_reports import LEDGER_ORDER
from shoptally.operators.skew import HotKeys, LookbackWindow, LookupTable
from shoptally.schemas import DIMENSIONS, PARALLELISM_SETTING, ROLLUP_LISTS
from shoptally.sources.storage import materialize

# Relative floating-point tolerance when comparing two sums of the same prices.
RELATIVE_TOLERANCE = 1e-9


def explode_rollup_entries(runs: DataFrame) -> DataFrame:
    """Explode both rollup arrays into one row per entry, with dimension and 1-based position."""
    other_cols = [name for name in runs.columns if name not in ROLLUP_LISTS]
    rollups = runs.select(
        *other_cols, F.inline(F.array(*map(_align_list_schema, DIMENSIONS)))
    )
    entries = rollups.select(
        *other_cols, "dimension", F.posexplode("entries").alias("index", "entry")
    )
    return entries.selectExpr(*other_cols, "dimension", "index + 1 AS place", "entry.*")


def _align_list_schema(dimension: str) -> Column:
    """Align a rollup array to the shared schema; ``arrays_zip`` pads missing averages with null."""
    rollup = F.col(f"by_{dimension}")
    avg_prices = (
        rollup["avg_price"]
        if dimension == "country"
        else F.array().cast("array<double>")
    )
    entries = F.arrays_zip(
        rollup[dimension].alias("group_key"),
        *(rollup[measure].alias(measure) for measure in COMPARED_MEASURES),
        avg_prices.alias("avg_price"),
    )
    return F.struct(F.lit(dimension).alias("dimension"), entries.alias("entries"))


def flatten_run_rollups(ledger: DataFrame) -> DataFrame:
    """Return one row per run and rollup entry, adding formatted measures for reports."""
    return explode_rollup_entries(ledger.select("run_id", *ROLLUP_LISTS)).withColumns(
        {
            "events_text": count_text(F.col("events")),
            "users_text": count_text(F.col("unique_users")),
            "revenue_text": money_text(F.col("revenue")),
        }
    )


def audit_launch_config(ledger: DataFrame) -> DataFrame:
    """Check that each run recorded its actual mode and used the recommended shuffle partitions."""
    configs = ledger.select(
        "run_id",
        "run_mode",
        mode_column(F.col("master")).alias("stated_mode"),
        mode_column(get_setting("spark.master")).alias("actual_mode"),
        get_int_setting("spark.sql.shuffle.partitions").alias("shuffle_partitions"),
        get_int_setting(PARALLELISM_SETTING).alias("cores"),
    )
    return configs.withColumn(
        "advised_partitions", recommended_partitions(F.col("cores"))
    ).selectExpr(
        "run_id",
        "run_mode",
        "stated_mode",
        "actual_mode",
        "coalesce(stated_mode != run_mode OR actual_mode != run_mode, false) AS mislabelled",
        "shuffle_partitions",
        "cores",
        "advised_partitions",
        "shuffle_partitions = advised_partitions AS as_advised",
    )


def audit_record_totals(ledger: DataFrame) -> DataFrame:
    """Check that each run's two rollups sum to its row count and agree on total revenue."""

    def array_sum_expr(dimension: str, measure: str, zero: str) -> str:
        merge_expr = "(total, value) -> total + coalesce(value, 0)"
        sum_expr = f"aggregate(by_{dimension}.{measure}, {zero}, {merge_expr})"
        return f"coalesce({sum_expr}, {zero}) AS {dimension}_{measure}"

    def no_violation_expr(violation: str) -> str:
        return " AND ".join(
            f"({violation.format(name)}) IS NOT TRUE" for name in DIMENSIONS
        )

    more_users_than_events = (
        "exists(by_{0}, entry -> entry.unique_users > entry.events)"
    )
    has_duplicate_keys = "size(array_distinct(by_{0}.{0})) < size(by_{0})"
    totals = ledger.selectExpr(
        "run_id",
        "total_rows",
        *(array_sum_expr(dimension, "events", "0L") for dimension in DIMENSIONS),
        *(array_sum_expr(dimension, "revenue", "0D") for dimension in DIMENSIONS),
        f"{no_violation_expr(more_users_than_events)} AS users_ok",
        f"{no_violation_expr(has_duplicate_keys)} AS keys_ok",
    )
    max_abs_revenue = "greatest(abs(country_revenue), abs(category_revenue))"
    tolerance = (
        f"greatest({REVENUE_TOLERANCE}D, {RELATIVE_TOLERANCE}D * {max_abs_revenue})"
    )
    checks = totals.selectExpr(
        "run_id",
        "country_events",
        "category_events",
        "country_revenue",
        "category_revenue",
        "total_rows <=> country_events AND total_rows <=> category_events AS rows_ok",
        f"abs(country_revenue - category_revenue) < {tolerance} AS revenue_ok",
        "users_ok",
        "keys_ok",
    )
    return checks.withColumn(
        "sound", F.expr("rows_ok AND revenue_ok AND users_ok AND keys_ok")
    )


def find_duplicate_runs(ledger: DataFrame) -> DataFrame:
    """Return runs that duplicate another except for ``run_id``, with the group's lowest run id.

    Records are compared by SHA-256 digest to avoid shuffling their rollup arrays and settings.
    """
    record = F.struct(*(name for name in ledger.columns if name != "run_id"))
    normalized = ledger.withColumn(
        "effective_config", F.sort_array(F.map_entries("effective_config"))
    )
    digest = F.sha2(
        F.to_json(record, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256
    )
    runs = materialize(
        normalized.select("run_id", "results_dir", digest.alias("digest"))
    )
    digest_counts = runs.groupBy("digest").agg(
        F.expr("min(run_id) AS first_run_id"), F.expr("count(*) AS entries")
    )
    duplicates = LookupTable(digest_counts.where("entries > 1"), ["digest"])
    return duplicates.join(runs).where("run_id != first_run_id").drop("digest")


def detect_result_drift(ledger: DataFrame) -> DataFrame:
    """Reconcile each run against the previous run with the same directory and input path."""

    def previous_run_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_run_id": F.lag("run_id").over(window),
            "left": F.lag("right").over(window),
        }

    keys = ["results_dir", "input_path"]
    runs = ledger.where("input_path IS NOT NULL").select(
        *keys, *LEDGER_ORDER, F.struct(*ROLLUP_LISTS).alias("right")
    )
    with_previous = _apply_series_window(
        runs, LookbackWindow(keys, LEDGER_ORDER, 1, previous_run_columns)
    )
    pairs = with_previous.where("previous_run_id IS NOT NULL").drop(
        *keys, "finished_at"
    )
    return summarize_run_comparison(pairs).selectExpr(
        "run_id",
        "previous_run_id",
        "match_keys AS matching_keys",
        "differs_keys AS differing_keys",
        "right_only_keys AS added_keys",
        "left_only_keys AS lost_keys",
        "NOT all_match AS drifted",
    )


def detect_slowdowns(
    ledger: DataFrame, lookback: int = 5, factor: float = 2.0
) -> DataFrame:
    """Compare each run's duration with the median of up to ``lookback`` preceding similar runs."""

    def prior_duration_columns(window: WindowSpec) -> dict[str, Column]:
        durations = F.collect_list("wall_clock_sec").over(
            window.rowsBetween(-lookback, -1)
        )
        return {"earlier": F.sort_array(durations)}

    keys = ["results_dir", "input_path", "run_mode"]
    runs = ledger.where("input_path IS NOT NULL AND wall_clock_sec > 0").select(
        *keys, *LEDGER_ORDER, "wall_clock_sec"
    )
    with_history = _apply_series_window(
        runs, LookbackWindow(keys, LEDGER_ORDER, lookback, prior_duration_columns)
    )
    baselines = (
        with_history.withColumn("n", F.size("earlier"))
        .where("n > 0")
        .selectExpr(
            "run_id",
            "wall_clock_sec",
            "n AS baseline_runs",
            "(earlier[int((n - 1) / 2)] + earlier[int(n / 2)]) / 2 AS baseline_sec",
        )
    )
    ratio = F.expr("wall_clock_sec / baseline_sec")
    return baselines.withColumns({"ratio": ratio, "slow": ratio > factor})


def _apply_series_window(runs: DataFrame, window: LookbackWindow) -> DataFrame:
    return HotKeys(runs, window.keys).route(runs, window.by_key, window.by_range)


def filter_timed_runs(ledger: DataFrame) -> DataFrame:
    """Return runs with a positive duration and row count, as needed to measure throughput."""
    return ledger.where("wall_clock_sec > 0 AND total_rows > 0")


def compute_throughput(ledger: DataFrame) -> DataFrame:
    """Compute median, best and overall rows per second by mode, parallelism and executor memory."""
    run_config = F.struct(
        "run_mode",
        get_setting(PARALLELISM_SETTING).alias("parallelism"),
        get_setting("spark.executor.memory").alias("executor_memory"),
    )
    runs = filter_timed_runs(ledger).withColumns(
        {"setup": run_config, "rate": F.expr("total_rows / wall_clock_sec")}
    )
    totals = runs.groupBy("setup").agg(
        F.expr("count(*) AS runs"),
        F.expr("max(rate) AS best_rate"),
        F.expr("sum(double(total_rows)) / sum(wall_clock_sec) AS overall_rate"),
    )
    return totals.join(compute_medians(runs, ["setup"], "rate"), "setup").selectExpr(
        "setup.*", "runs", "median AS median_rate", "best_rate", "overall_rate"
    )
