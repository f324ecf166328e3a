"""Reports that compare runs within a results directory.

The latest run is always selected with an aggregate, so partial aggregation reduces a directory
with many runs to one candidate per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.runs import (
    KNOWN_MODES,
    mode_sort_key,
    ratio_or_zero,
    get_setting,
)
from shoptally.functions.text import count_text, duration_text
from shoptally.operators.reconcile import (
    REVENUE_TOLERANCE,
    compare_runs,
    summarize_run_comparison,
)
from shoptally.schemas import RECORDED_SETTINGS, ROLLUP_LISTS
from shoptally.sources.run_records import file_epoch

# Sort keys that determine the latest run, for record files and for the ledger respectively.
FILE_ORDER = ("file_name",)
LEDGER_ORDER = ("finished_at", "run_id")


def get_latest_per_mode(records: DataFrame) -> DataFrame:
    """Return the record whose file name sorts last for each directory and mode."""
    keys = ["results_dir", "run_mode"]
    record = F.struct(*(name for name in records.columns if name not in keys))
    latest = records.groupBy(*keys).agg(F.max_by(record, "file_name").alias("record"))
    return latest.select(*keys, "record.*")


def get_latest_run_pairs(
    runs: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the two runs to compare per directory; a side with no runs is null.

    ``left`` is the latest local run. ``right`` is the latest cluster run, falling back to the
    latest yarn run. This is a plain aggregation, so it also supports streaming DataFrames.
    """
    run_struct = f"struct({', '.join(columns)})"
    sort_keys = ", ".join(order_by)
    left_order = f"if(run_mode = 'local', struct({sort_keys}), NULL)"
    right_order = f"if(run_mode != 'local', struct(run_mode = 'cluster' AS preferred, {sort_keys}), NULL)"
    return (
        runs.where(F.col("run_mode").isin(*KNOWN_MODES))
        .groupBy("results_dir")
        .agg(
            F.expr(f"max_by({run_struct}, {left_order})").alias("left"),
            F.expr(f"max_by({run_struct}, {right_order})").alias("right"),
        )
    )


def has_both_sides() -> Column:
    """Return a predicate for rows of ``get_latest_run_pairs`` where both runs are present."""
    return F.expr("left IS NOT NULL AND right IS NOT NULL")


def compare_latest_runs(
    records: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Compare the latest local and cluster rollups per directory and key."""
    pairs = get_latest_run_pairs(records, FILE_ORDER, ROLLUP_LISTS)
    return compare_runs(pairs.where(has_both_sides()), tolerance)


def compare_run_speeds(
    records: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Report per directory which run was faster, by how much, and whether the rollups match."""
    pairs = get_latest_run_pairs(
        records, FILE_ORDER, ["run_mode", "wall_clock_sec", *ROLLUP_LISTS]
    )
    complete_pairs = pairs.where(has_both_sides()).selectExpr(
        "*",
        "right.run_mode AS right_mode",
        "left.wall_clock_sec AS local_sec",
        "right.wall_clock_sec AS cluster_sec",
    )
    local = F.col("local_sec")
    cluster = F.col("cluster_sec")
    return summarize_run_comparison(complete_pairs, tolerance).select(
        "results_dir",
        "right_mode",
        local,
        cluster,
        ratio_or_zero(local, cluster).alias("ratio"),
        (ratio_or_zero(local - cluster, local) * 100).alias("saved_percent"),
        F.when(cluster < local, "cluster")
        .when(cluster >= local, "local")
        .alias("faster"),
        "mismatches",
        "all_match",
    )


def get_latest_timings(records: DataFrame) -> DataFrame:
    """Return the latest run per directory and mode, with report position and formatted numbers."""
    report_cols = ["file_name", "master", "wall_clock_sec", "total_rows"]
    latest = get_latest_per_mode(
        records.select("results_dir", "run_mode", *report_cols)
    )
    window = Window.partitionBy("results_dir").orderBy(
        mode_sort_key(F.col("run_mode")), "run_mode"
    )
    return latest.select(
        "results_dir",
        "run_mode",
        F.row_number().over(window).alias("place"),
        *report_cols,
        duration_text(F.col("wall_clock_sec")).alias("duration_text"),
        count_text(F.col("total_rows")).alias("rows_text"),
    )


def get_latest_by_epoch(records: DataFrame) -> DataFrame:
    """Return each mode's latest run by file name epoch, alongside the latest by name order.

    The two can differ when epochs have different lengths or a file name has no epoch. The reports
    sort by name, so in that case they show an older run.
    """
    mode_stats = records.groupBy("results_dir", "run_mode").agg(
        F.expr("count(*) AS runs"),
        F.max(F.struct(file_epoch().alias("epoch_sec"), "file_name")).alias("newest"),
        F.expr("max(file_name) AS last_by_name"),
    )
    return mode_stats.selectExpr(
        "results_dir",
        "run_mode",
        "runs",
        "newest.file_name",
        "newest.epoch_sec",
        "last_by_name",
        "newest.file_name = last_by_name AS orders_agree",
    )


def compute_mode_coverage(ledger: DataFrame) -> DataFrame:
    """Report each directory's present, missing and unknown modes, and whether it is comparable."""
    modes = ledger.groupBy("results_dir").agg(
        F.expr("count(*) AS runs"), F.expr("collect_set(run_mode) AS modes")
    )
    known = F.lit(list(KNOWN_MODES))
    present = F.array_intersect(known, "modes")
    unknown = F.sort_array(F.array_except("modes", known))
    mode_arrays = {
        "known_modes": present,
        "missing_modes": F.array_except(known, "modes"),
        "extra_modes": unknown,
        "report_order": F.concat(present, unknown),
    }
    return modes.select(
        "results_dir",
        "runs",
        *(
            F.array_join(names, ",").alias(column)
            for column, names in mode_arrays.items()
        ),
        (F.array_contains("modes", "local") & (F.size(present) > 1)).alias(
            "comparable"
        ),
    )


def compare_settings(ledger: DataFrame) -> DataFrame:
    """Compare the recorded settings of each directory's latest local and cluster runs."""
    pairs = get_latest_run_pairs(ledger, LEDGER_ORDER, ["effective_config"]).where(
        has_both_sides()
    )
    setting_name = F.col("setting_name")
    settings = pairs.withColumn(
        "setting_name", F.explode(F.lit(list(RECORDED_SETTINGS)))
    ).select(
        "results_dir",
        setting_name,
        get_setting(setting_name, "left.effective_config").alias("local_value"),
        get_setting(setting_name, "right.effective_config").alias("cluster_value"),
    )
    return settings.withColumn("differs", F.expr("local_value != cluster_value"))


def compute_speedup_by_size(ledger: DataFrame) -> DataFrame:
    """Compute cluster speedup over local mode, by order of magnitude of the input row count.

    ``runs`` counts every timed local, cluster or yarn run. Runs with the same directory and row
    count form a comparison if both sides are present, and each side's duration is the geometric
    mean of its runs. ``typical_ratio`` is the geometric mean of local duration divided by cluster
    duration, so a 2x speedup and a 2x slowdown cancel out.
    """
    timed_runs = ledger.where("total_rows > 0 AND wall_clock_sec > 0")
    grouped = timed_runs.where(F.col("run_mode").isin(*KNOWN_MODES)).groupBy(
        "results_dir", "total_rows"
    )
    durations = grouped.agg(
        F.expr("count(*) AS runs"),
        F.expr(
            "exp(avg(ln(wall_clock_sec)) FILTER (WHERE run_mode = 'local')) AS local_sec"
        ),
        F.expr(
            "exp(avg(ln(wall_clock_sec)) FILTER (WHERE run_mode != 'local')) AS cluster_sec"
        ),
    )
    size_bucket = F.expr("bigint(rpad('1', length(total_rows), '0')) AS rows_from")
    return (
        durations.withColumn("ratio", F.expr("local_sec / cluster_sec"))
        .groupBy(size_bucket)
        .agg(
            F.expr("sum(runs) AS runs"),
            F.expr("sum(nvl2(ratio, runs, 0)) AS compared_runs"),
            F.expr("count(ratio) AS comparisons"),
            F.expr("count_if(round(ratio, 12) > 1) AS cluster_wins"),
            F.expr("exp(avg(ln(ratio))) AS typical_ratio"),
            F.expr(
                "100 * sum(local_sec - cluster_sec) / sum(ratio * cluster_sec) AS saved_percent"
            ),
        )
    )
