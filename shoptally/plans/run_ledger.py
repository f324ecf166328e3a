"""Audit and statistics queries over the run_ledger table of typed run records."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import run_audits, run_reports
from shoptally.plans.shared_sql import LEDGER_PAIRS, compare_runs_sql, run_entries_sql
from shoptally.schemas import PARALLELISM_SETTING, RECORDED_SETTINGS
from shoptally.sources.tables import read_table


def run_rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested rollups of all run records and add report-formatted measures."""
    return run_audits.flatten_run_rollups(read_table(spark, data_dir, "run_ledger"))


RUN_ROLLUP_ROWS_SQL = f"""
    SELECT *, format('{{:,}}', events) AS events_text, format('{{:,}}', unique_users) AS users_text,
           format('{{:,.2f}}', revenue) AS revenue_text
    FROM {run_entries_sql("run_ledger")}"""


def run_launch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs with a mislabelled mode or a non-recommended shuffle partition count."""
    return run_audits.audit_launch_config(read_table(spark, data_dir, "run_ledger"))


_MODE_SQL = """CASE WHEN {0} LIKE 'local%' THEN 'local' WHEN {0} LIKE 'spark://%' THEN 'cluster'
    WHEN {0} = 'yarn' THEN 'yarn' WHEN {0} <> '<default>' THEN 'other' END"""
_WHOLE_SETTING_SQL = (
    "try_cast(regexp_extract(effective_config['{0}'], '^[0-9]{{1,9}}$') AS INT)"
)
RUN_LAUNCH_AUDIT_SQL = f"""
    SELECT run_id, run_mode, {_MODE_SQL.format("master")} AS stated_mode,
           {_MODE_SQL.format("effective_config['spark.master']")} AS actual_mode,
           coalesce(stated_mode, run_mode) <> run_mode
               OR coalesce(actual_mode, run_mode) <> run_mode AS mislabelled,
           {_WHOLE_SETTING_SQL.format("spark.sql.shuffle.partitions")} AS shuffle_partitions,
           {_WHOLE_SETTING_SQL.format(PARALLELISM_SETTING)} AS cores,
           if(cores < 4, 8, 2 * cores) AS advised_partitions,
           shuffle_partitions = advised_partitions AS as_advised
    FROM run_ledger"""


def run_mode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each directory's run modes and whether a local vs. cluster comparison is possible."""
    return run_reports.compute_mode_coverage(read_table(spark, data_dir, "run_ledger"))


RUN_MODE_COVERAGE_SQL = """
    SELECT results_dir, runs, coalesce(array_to_string(known, ','), '') AS known_modes,
           coalesce(array_to_string(absent, ','), '') AS missing_modes,
           coalesce(array_to_string(extra, ','), '') AS extra_modes,
           array_to_string(known || extra, ',') AS report_order,
           'local' IN modes AND ('cluster' IN modes OR 'yarn' IN modes) AS comparable
    FROM (SELECT *, [m FOR m IN usual IF m IN modes] AS known,
                 [m FOR m IN usual IF m NOT IN modes] AS absent,
                 [m FOR m IN modes IF m NOT IN usual] AS extra
          FROM (SELECT results_dir, count(*) AS runs, list_sort(list(DISTINCT run_mode)) AS modes,
                       ['local', 'cluster', 'yarn'] AS usual
                FROM run_ledger GROUP BY results_dir))"""


def run_config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the settings of each directory's latest local and cluster runs."""
    return run_reports.compare_settings(read_table(spark, data_dir, "run_ledger"))


RUN_CONFIG_DIFF_SQL = f"""
    SELECT p.results_dir, setting_name,
           coalesce(l.effective_config[setting_name], '<default>') AS local_value,
           coalesce(r.effective_config[setting_name], '<default>') AS cluster_value,
           local_value <> cluster_value AS differs
    FROM (SELECT *, unnest({list(RECORDED_SETTINGS)}) AS setting_name FROM {LEDGER_PAIRS}) p
    JOIN run_ledger l ON l.run_id = left_id JOIN run_ledger r ON r.run_id = right_id"""


def run_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run record for internal consistency."""
    return run_audits.audit_record_totals(read_table(spark, data_dir, "run_ledger"))


RUN_RECORD_AUDIT_SQL = f"""
    SELECT run_id,
           coalesce(sum(events) FILTER (dimension = 'country'), 0)::BIGINT AS country_events,
           coalesce(sum(events) FILTER (dimension = 'category'), 0)::BIGINT AS category_events,
           coalesce(sum(revenue) FILTER (dimension = 'country'), 0) AS country_revenue,
           coalesce(sum(revenue) FILTER (dimension = 'category'), 0) AS category_revenue,
           coalesce(country_events = total_rows AND category_events = total_rows, false) AS rows_ok,
           abs(country_revenue - category_revenue)
               < greatest(0.01, 1e-9 * abs(country_revenue), 1e-9 * abs(category_revenue))
               AS revenue_ok,
           count(*) FILTER (unique_users > events) = 0 AS users_ok,
           count(DISTINCT [dimension, group_key]) = count(*) AS keys_ok,
           rows_ok AND revenue_ok AND users_ok AND keys_ok AS sound
    FROM run_ledger LEFT JOIN {run_entries_sql("run_ledger")} USING (run_id)
    GROUP BY run_id, total_rows"""


def run_result_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by reconciling each run with the previous run on the same input."""
    return run_audits.detect_result_drift(read_table(spark, data_dir, "run_ledger"))


RUN_RESULT_DRIFT_SQL = f"""
    WITH pairs AS (
        SELECT run_id AS right_id, lag(run_id) OVER series AS left_id
        FROM run_ledger WHERE input_path IS NOT NULL
        WINDOW series AS (PARTITION BY results_dir, input_path ORDER BY finished_at, run_id)
        QUALIFY left_id IS NOT NULL)
    SELECT right_id AS run_id, left_id AS previous_run_id,
           count(*) FILTER (status = 'match') AS matching_keys,
           count(*) FILTER (status = 'differs') AS differing_keys,
           count(*) FILTER (status = 'right_only') AS added_keys,
           count(*) FILTER (status = 'left_only') AS lost_keys,
           differing_keys + added_keys + lost_keys > 0 AS drifted
    FROM pairs LEFT JOIN {compare_runs_sql("run_ledger", "pairs")} USING (left_id, right_id)
    GROUP BY right_id, left_id"""


def run_throughput_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput in rows per second by mode, parallelism and executor memory."""
    return run_audits.compute_throughput(read_table(spark, data_dir, "run_ledger"))


RUN_THROUGHPUT_BY_CONFIG_SQL = f"""
    SELECT run_mode,
           coalesce(effective_config['{PARALLELISM_SETTING}'], '<default>') AS parallelism,
           coalesce(effective_config['spark.executor.memory'], '<default>') AS executor_memory,
           count(*) AS runs, median(total_rows / wall_clock_sec) AS median_rate,
           max(total_rows / wall_clock_sec) AS best_rate,
           sum(total_rows) / sum(wall_clock_sec) AS overall_rate
    FROM run_ledger WHERE wall_clock_sec > 0 AND total_rows > 0 GROUP BY ALL"""


def run_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that take over twice the median duration of the previous five comparable runs."""
    return run_audits.detect_slowdowns(read_table(spark, data_dir, "run_ledger"))


RUN_SLOWDOWN_ALERTS_SQL = """
    SELECT run_id, wall_clock_sec, (count(*) OVER earlier)::INT AS baseline_runs,
           median(wall_clock_sec) OVER earlier AS baseline_sec,
           wall_clock_sec / baseline_sec AS ratio, ratio > 2 AS slow
    FROM run_ledger WHERE input_path IS NOT NULL AND wall_clock_sec > 0
    WINDOW earlier AS (PARTITION BY results_dir, input_path, run_mode ORDER BY finished_at, run_id
                       ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_runs > 0"""


def run_speedup_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster speedup by input size, using all timed runs across directories."""
    return run_reports.compute_speedup_by_size(
        read_table(spark, data_dir, "run_ledger")
    )


RUN_SPEEDUP_BY_SIZE_SQL = """
    SELECT (10 ** (length(total_rows::VARCHAR) - 1))::BIGINT AS rows_from, sum(n)::BIGINT AS runs,
           coalesce(sum(n) FILTER (l + r > 0), 0)::BIGINT AS compared_runs,
           count(l + r) AS comparisons, count(*) FILTER (round(l / r, 12) > 1) AS cluster_wins,
           geomean(l / r) AS typical_ratio, sum(l - r) / sum(l + 0 * r) * 100 AS saved_percent
    FROM (SELECT total_rows, count(*) AS n,
                 geomean(if(run_mode = 'local', wall_clock_sec, NULL)) AS l,
                 geomean(if(run_mode = 'local', NULL, wall_clock_sec)) AS r
          FROM run_ledger
          WHERE total_rows > 0 AND wall_clock_sec > 0 AND run_mode IN ('local', 'cluster', 'yarn')
          GROUP BY results_dir, total_rows)
    GROUP BY rows_from"""


def run_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate runs recorded under another id, which the statistics double-count."""
    return run_audits.find_duplicate_runs(read_table(spark, data_dir, "run_ledger"))


RUN_DOUBLE_ENTRIES_SQL = """
    SELECT run_id, results_dir, min(run_id) OVER same AS first_run_id, count(*) OVER same AS entries
    FROM run_ledger
    WINDOW same AS (
        PARTITION BY results_dir, finished_at, run_mode, master, input_path, wall_clock_sec,
                     total_rows, list_sort(map_entries(effective_config)), by_country, by_category)
    QUALIFY run_id <> first_run_id"""
