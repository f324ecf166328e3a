"""End-to-end runs of the rollup and dataset generation jobs."""

import sys
import time
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.jobs import dataset
from shoptally.jobs.comparison import SUMMARY_FILE, compare_setups
from shoptally.jobs.rollup_job import RollupJob, record_run, materialize_sorted_rollups
from shoptally.jobs.workspace import DATASET, REPORT, RESULTS, Workspace
from shoptally.operators import markdown, rollup
from shoptally.operators.reconcile import COMPARED_MEASURES
from shoptally.operators.run_audits import explode_rollup_entries
from shoptally.plans.shared_sql import dimension_rollups_sql, csv_events_sql
from shoptally.schemas import ROLLUP_LISTS
from shoptally.sources.csv_lines import SPACES_AND_CONTROLS, restore_csv_files
from shoptally.sources.event_csv import read_export
from shoptally.sources.pages import read_named_files
from shoptally.sources.run_records import read_run_files, get_valid_run_records
from shoptally.sources.storage import scratch_dir
from shoptally.sources.tables import (
    read_allowed_values,
    read_event_table,
    read_table,
    table_path,
)


def csv_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup job on the archived CSV exports and return its output.

    The result has both rollups, plus one row of dimension ``total`` with the recorded row count.
    """
    work_dir = scratch_dir(spark, "csv-rollups")
    lines = read_table(spark, data_dir, "event_csv_lines")
    restore_csv_files(lines, f"{work_dir}/input", SPACES_AND_CONTROLS)
    job = RollupJob(spark, f"{work_dir}/output", f"{work_dir}/results")
    run = job.run(f"{work_dir}/input")
    total = spark.sql(f"SELECT 'total' AS dimension, {run.total_rows}L AS events")
    return job.read().unionByName(total, allowMissingColumns=True)


CSV_ROLLUP_JOB_SQL = f"""
    WITH events AS {csv_events_sql(SPACES_AND_CONTROLS)}
    SELECT * FROM {dimension_rollups_sql("events")}
    UNION ALL SELECT 'total', NULL, count(*), NULL, NULL, NULL FROM events"""


def run_record_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the event log, write a run record with master ``local[*]``, and read it back."""
    input_path = table_path(data_dir, "event_log")
    results_dir = scratch_dir(spark, "results")
    start_time = time.perf_counter()
    rollups = materialize_sorted_rollups(
        rollup.compute_dimension_rollups(read_event_table(spark, input_path))
    )
    record_run(
        rollups,
        input_path,
        results_dir,
        time.perf_counter() - start_time,
        master="local[*]",
    )
    record = get_valid_run_records(read_run_files(spark, results_dir))
    return explode_rollup_entries(
        record.select("run_mode", "master", "total_rows", *ROLLUP_LISTS)
    )


RUN_RECORD_APPEND_SQL = f"""
    SELECT 'local' AS run_mode, 'local[*]' AS master,
           (SELECT count(*) FROM event_log) AS total_rows, dimension,
           row_number() OVER (PARTITION BY dimension ORDER BY group_key NULLS FIRST)::INT AS place,
           * EXCLUDE (dimension)
    FROM {dimension_rollups_sql("event_log")}"""


class _InterruptedRollupJob(RollupJob):
    """Rollup job that simulates a failure between its two writes."""

    def store(self, rollups: DataFrame, dimension: str) -> None:
        super().store(rollups, dimension)
        raise InterruptedError(f"stopped after storing by_{dimension}")


def rollup_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt the job between its two writes, rerun it, and return its output.

    An initial run over the deliveries populates the output directory, so the interrupted run leaves
    one fresh rollup and one stale one. ``run_records`` counts the run records after the rerun.
    """
    work_dir = scratch_dir(spark, "restart")
    log_path = table_path(data_dir, "event_log")
    job = RollupJob(spark, f"{work_dir}/output", f"{work_dir}/results")
    job.run(table_path(data_dir, "event_deliveries"), read_event_table)
    with suppress(InterruptedError):
        _InterruptedRollupJob(spark, job.output_dir, job.results_dir).run(
            log_path, read_event_table
        )
    job.run(log_path, read_event_table)
    record_count = get_valid_run_records(
        read_run_files(spark, job.results_dir), []
    ).count()
    return job.read().withColumn("run_records", F.lit(record_count))


ROLLUP_JOB_RESTART_SQL = (
    f"SELECT *, 2 AS run_records FROM {dimension_rollups_sql('event_log')}"
)


def two_mode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with two partitioning configs and reconcile the two run records by key.

    The run labelled ``cluster`` uses more, smaller input and shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cluster_conf = {
        "spark.sql.shuffle.partitions": shuffle_partitions
        + shuffle_partitions // 2
        + 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.files.maxPartitionBytes": "96m",
        "spark.sql.files.minPartitionNum": 2 * spark.sparkContext.defaultParallelism,
    }
    comparison = compare_setups(
        spark,
        table_path(data_dir, "event_log"),
        {"local": {}, "cluster": cluster_conf},
        scratch_dir(spark, "two-modes"),
        read_event_table,
    )
    local_measures = [f"left_{name} AS {name}" for name in COMPARED_MEASURES]
    return comparison.selectExpr("dimension", "group_key", *local_measures, "status")


TWO_MODE_AGREEMENT_SQL = f"""
    SELECT * EXCLUDE (avg_price), 'match' AS status FROM {dimension_rollups_sql("event_log")}"""


def generate_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic events matching the event log's row count and read them back."""
    path = scratch_dir(spark, "generated")
    row_count = read_table(spark, data_dir, "event_log").count()
    dataset.write_events(spark, path, row_count, read_allowed_values(spark, data_dir))
    return read_export(spark, path)


def generate_csv_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic events targeting the byte size of the CSV exports and return output stats."""
    path = scratch_dir(spark, "generated")
    lines = read_table(spark, data_dir, "event_csv_lines")
    target_bytes = lines.selectExpr(
        "coalesce(sum(octet_length(line_text) + 1), 0)"
    ).first()[0]
    allowed_values = read_allowed_values(spark, data_dir)
    written_bytes = dataset.write_events_to_size(
        spark, path, target_bytes / dataset.GIB, allowed_values
    )
    return read_export(spark, path).selectExpr(
        f"{target_bytes}L AS target_bytes",
        f"{target_bytes}D / {dataset.GIB} AS target_gib",
        f"{written_bytes}L AS written_bytes",
        "count(*) AS total_rows",
        "min(id) AS min_id",
        "max(id) AS max_id",
    )


def default_workspace_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate data, roll it up twice and report in an empty workspace; summarize each artifact.

    The dataset has the same row count as the event log, and every artifact must cover all rows.
    """
    workspace = Workspace(spark, scratch_dir(spark, "workspace"))
    row_count = read_table(spark, data_dir, "event_log").count()
    workspace.generate(row_count, allowed=read_allowed_values(spark, data_dir))
    for master in ("local[*]", "spark://spark-master:7077"):
        job = workspace.rollup_job(master=master, show=partial(print, file=sys.stderr))
        job.run(workspace.locate(DATASET))
    workspace.comparison_job().run()

    def summarize_artifact(
        df: DataFrame, name: str, location: str, events_expr: str, entries_expr: str
    ):
        agg_exprs = (
            f"coalesce({events_expr}, 0L) AS events",
            f"bigint({entries_expr}) AS entries",
        )
        return df.selectExpr(
            f"'{name}' AS artifact", f"'{location}' AS location", *agg_exprs
        )

    events = read_export(spark, workspace.locate(DATASET))
    summaries = [summarize_artifact(events, "dataset", DATASET, "count(*)", "count(*)")]
    for name in ROLLUP_LISTS:
        table = spark.read.parquet(workspace.locate(f"{RESULTS}/{name}"))
        summaries.append(
            summarize_artifact(
                table, name, f"{RESULTS}/{name}", "sum(events)", "count(*)"
            )
        )
    records = get_valid_run_records(read_run_files(spark, workspace.locate(RESULTS)))
    for mode in ("local", "cluster"):
        record = records.where(F.col("file_name").startswith(f"{mode}_"))
        count_exprs = "total_rows", "size(by_country) + size(by_category)"
        summaries.append(
            summarize_artifact(
                record, f"{mode}_record", f"{RESULTS}/{mode}_*.json", *count_exprs
            )
        )
    page_stats = markdown.extract_page_stats(
        read_named_files(spark, workspace.locate(REPORT), SUMMARY_FILE)
    )
    summaries.append(
        summarize_artifact(
            page_stats, "report", f"{REPORT}/{SUMMARY_FILE}", "local_rows", "matches"
        )
    )
    return reduce(lambda acc, df: acc.union(df), summaries)
