"""Reports built from the raw JSON run files in the results directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.jobs.comparison import PAGES_FOLDER, ComparisonJob
from shoptally.jobs.loads import RunArchive
from shoptally.operators.markdown import extract_page_stats, page_file_name
from shoptally.operators.run_reports import get_latest_by_epoch
from shoptally.plans.shared_sql import compare_runs_sql, latest_run_pairs_sql
from shoptally.sources.pages import read_named_files
from shoptally.sources.run_records import is_json_file, get_valid_run_records
from shoptally.sources.storage import scratch_dir
from shoptally.sources.tables import read_table, table_path

_ENTRY = '"events": "BIGINT", "unique_users": "BIGINT", "revenue": "DOUBLE", "avg_price": "DOUBLE"'
_PARSED_FILES_SQL = f"""(
    SELECT results_dir, file_name, [results_dir, file_name] AS run_id,
           CASE WHEN file_name NOT LIKE '%.json' THEN 'ignored'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
                WHEN (doc ->> 'mode') IS NULL THEN 'no_mode' ELSE 'loaded' END AS status,
           doc ->> 'mode' AS run_mode, doc ->> 'master' AS master, doc ->> 'input' AS input_path,
           (doc ->> 'wall_clock_sec')::DOUBLE AS wall_clock_sec,
           (doc ->> 'total_rows')::BIGINT AS total_rows,
           json_keys(doc ->> 'effective_config') AS settings,
           from_json(doc -> 'by_country', '[{{"country": "VARCHAR", {_ENTRY}}}]') AS by_country,
           from_json(doc -> 'by_category', '[{{"category": "VARCHAR", {_ENTRY}}}]') AS by_category
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM run_files))"""
_WITH_RECORDS_SQL = f"""
    WITH records AS MATERIALIZED (SELECT * EXCLUDE (status) FROM {_PARSED_FILES_SQL}
                                  WHERE status = 'loaded'),
    pairs AS {latest_run_pairs_sql("records", "file_name DESC")}"""


def _build_comparison_job(spark: SparkSession, data_dir: str) -> ComparisonJob:
    return ComparisonJob(
        spark, table_path(data_dir, "run_files"), scratch_dir(spark, "report")
    )


def run_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a per-key diff of each directory's latest local and cluster rollups."""
    return _build_comparison_job(spark, data_dir).write_comparison()


RUN_COMPARISON_REPORT_SQL = f"""{_WITH_RECORDS_SQL}
    SELECT * EXCLUDE (left_id, right_id)
    FROM pairs JOIN {compare_runs_sql("records", "pairs")} USING (left_id, right_id)"""


def run_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the timings of the latest run per directory and mode, in report order."""
    return _build_comparison_job(spark, data_dir).write_timings()


RUN_TIMING_REPORT_SQL = f"""{_WITH_RECORDS_SQL}
    SELECT results_dir, run_mode,
           row_number() OVER (
               PARTITION BY results_dir
               ORDER BY list_position(['local', 'cluster', 'yarn'], run_mode), run_mode
           )::INT AS place,
           file_name, master, wall_clock_sec, total_rows,
           printf('%.2f sec (≈ %.1f min)', wall_clock_sec, wall_clock_sec / 60) AS duration_text,
           format('{{:,}}', total_rows) AS rows_text
    FROM (SELECT * FROM records
          QUALIFY file_name = max(file_name) OVER (PARTITION BY results_dir, run_mode))"""


def run_speed_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return, per directory, which mode was faster and whether the results match."""
    return _build_comparison_job(spark, data_dir).write_verdicts()


RUN_SPEED_VERDICT_SQL = f"""{_WITH_RECORDS_SQL}
    SELECT p.results_dir, r.run_mode AS right_mode,
           l.wall_clock_sec AS local_sec, r.wall_clock_sec AS cluster_sec,
           if(cluster_sec = 0, 0 * local_sec, local_sec / cluster_sec) AS ratio,
           if(local_sec = 0, 0 * cluster_sec, (local_sec - cluster_sec) / local_sec * 100)
               AS saved_percent,
           CASE cluster_sec < local_sec WHEN true THEN 'cluster' WHEN false THEN 'local' END
               AS faster,
           mismatches, mismatches = 0 AS all_match
    FROM (SELECT results_dir, left_id, right_id, count(*) FILTER (status <> 'match') AS mismatches
          FROM pairs LEFT JOIN {compare_runs_sql("records", "pairs")} USING (left_id, right_id)
          GROUP BY ALL) p
    JOIN records l ON l.run_id = left_id JOIN records r ON r.run_id = right_id"""


def run_report_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full comparison job and return each directory's report as a Markdown page."""
    return _build_comparison_job(spark, data_dir).run()


def run_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one Markdown file per results directory and return stats parsed from each file."""
    run_files_path = table_path(data_dir, "run_files")
    report_dir = scratch_dir(spark, "report")
    pages = ComparisonJob(spark, run_files_path, report_dir).run()
    page_stats = extract_page_stats(
        read_named_files(spark, f"{report_dir}/{PAGES_FOLDER}", "*.md")
    )
    return (
        pages.select("results_dir", page_file_name().alias("name"))
        .join(page_stats, "name")
        .select(
            "results_dir",
            F.concat_ws("/", F.lit(PAGES_FOLDER), "name").alias("report_path"),
            *("no_data", "timing_rows", "right_mode", "country_rows", "category_rows"),
        )
    )


RUN_REPORT_FILES_SQL = f"""{_WITH_RECORDS_SQL},
    compared AS (
        SELECT p.results_dir, any_value(run_mode) AS right_mode,
               count(*) FILTER (dimension = 'country') AS countries,
               count(*) FILTER (dimension = 'category') AS categories
        FROM pairs p JOIN records ON run_id = right_id
        LEFT JOIN {compare_runs_sql("records", "pairs")} USING (left_id, right_id) GROUP BY ALL)
    SELECT results_dir,
           format('pages/runs-{{}}-{{}}.md',
                  right(regexp_replace(results_dir, '[^A-Za-z0-9]+', '-', 'g'), 60),
                  sha256(results_dir)[:32]) AS report_path,
           modes IS NULL AS no_data, coalesce(modes, 0) AS timing_rows, right_mode,
           coalesce(countries, 0) AS country_rows, coalesce(categories, 0) AS category_rows
    FROM (SELECT DISTINCT results_dir FROM run_files) LEFT JOIN compared USING (results_dir)
    LEFT JOIN (SELECT results_dir, count(DISTINCT run_mode) AS modes FROM records GROUP BY ALL)
    USING (results_dir)"""


def run_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run files into an archive and return each file's load status from its tables."""
    files = read_table(spark, data_dir, "run_files")
    archive = RunArchive(spark, scratch_dir(spark, "run-archive"))
    archive.load(files)
    collection_columns = {
        "config": "effective_config",
        "country": "by_country",
        "category": "by_category",
    }
    loaded = archive.ledger.read().selectExpr(
        *archive.KEYS,
        "'loaded' AS status",
        "run_mode",
        "master",
        "input_path",
        "wall_clock_sec",
        "total_rows",
        *(
            f"nullif(size({column}), -1) AS {name}_entries"
            for name, column in collection_columns.items()
        ),
    )
    ignored = files.where(~is_json_file()).selectExpr(
        *archive.KEYS, "'ignored' AS status"
    )
    not_loaded = archive.quarantine.read().drop("body").unionByName(ignored)
    return loaded.unionByName(not_loaded, allowMissingColumns=True)


RUN_FILES_LOAD_SQL = f"""
    WITH parsed AS {_PARSED_FILES_SQL}
    SELECT results_dir, file_name, status, run_mode, master, input_path, wall_clock_sec, total_rows,
           len(settings)::INT AS config_entries, len(by_country)::INT AS country_entries,
           len(by_category)::INT AS category_entries
    FROM parsed WHERE status = 'loaded'
    UNION ALL BY NAME SELECT results_dir, file_name, status FROM parsed WHERE status <> 'loaded'"""


def latest_run_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's latest run by file name epoch, and whether it also sorts last by name."""
    return get_latest_by_epoch(
        get_valid_run_records(read_table(spark, data_dir, "run_files"), [])
    )


LATEST_RUN_BY_EPOCH_SQL = rf"""{_WITH_RECORDS_SQL}
    SELECT *, file_name = last_by_name AS orders_agree
    FROM (SELECT results_dir, run_mode, count(*) AS runs,
                 first(name ORDER BY seconds DESC NULLS LAST, name DESC) AS file_name,
                 max(seconds) AS epoch_sec, max(name) AS last_by_name
          FROM (SELECT results_dir, run_mode, file_name AS name,
                       try_cast(regexp_extract(name, '_([0-9]{{1,18}})\.json$', 1) AS BIGINT)
                           AS seconds
                FROM records)
          GROUP BY ALL)"""
