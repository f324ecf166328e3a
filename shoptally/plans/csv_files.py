"""Ingestion, validation, conversion and export of event CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.jobs import loads
from shoptally.operators.csv_checks import check_headers
from shoptally.plans.shared_sql import (
    COLUMNS,
    MEASURES,
    csv_content_sql,
    csv_events_sql,
    csv_fields_sql,
    with_event_time_sql,
)
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.csv_lines import SPACES, SPACES_AND_TABS, restore_csv_files
from shoptally.sources.event_csv import export_events, read_event_csv, read_export
from shoptally.sources.storage import scratch_dir
from shoptally.sources.tables import read_table


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as CSV files and read them with the event schema."""
    path = scratch_dir(spark, "exports")
    restore_csv_files(
        read_table(spark, data_dir, "event_csv_lines"), path, SPACES_AND_TABS
    )
    return read_event_csv(spark, path)


CSV_TYPED_SCAN_SQL = f"SELECT {COLUMNS} FROM {csv_events_sql(SPACES_AND_TABS)}"


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against the schema and count its data lines."""
    return check_headers(read_table(spark, data_dir, "event_csv_lines")).drop(
        "header_line_no"
    )


def _headers_sql(blank_chars: str) -> str:
    return f"""
        WITH content AS {csv_content_sql(blank_chars)}, headers AS (
            SELECT file_id, {list(EVENT_COLUMNS)} AS expected,
                   {csv_fields_sql("lower(regexp_replace(line_text, '^' || chr(65279), ''))")} AS names
            FROM content WHERE is_header)
        SELECT file_id,
               CASE WHEN names IS NULL THEN 'empty' WHEN names = expected THEN 'ok'
                    WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
                    WHEN list_has_any(names, expected) THEN 'mismatch' ELSE 'missing' END AS status,
               [i FOR i IN range(1, 10) IF names[i] IS DISTINCT FROM expected[i]][1]::INT
                   AS first_wrong_field,
               (SELECT count(*) FROM content c WHERE c.file_id = f.file_id AND NOT is_header)
                   AS data_lines
        FROM (SELECT DISTINCT file_id FROM event_csv_lines) f LEFT JOIN headers USING (file_id)"""


CSV_HEADER_CHECK_SQL = _headers_sql(SPACES_AND_TABS)


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed lines, quarantine the rest, and count lines per file and outcome."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    classified_lines = loads.load_csv_strictly(lines, scratch_dir(spark, "strict-load"))
    return classified_lines.groupBy("file_id", "outcome").agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(line_no) AS first_line_no"),
        F.expr("sum(if(outcome = 'accepted', price, NULL)) AS revenue"),
    )


CSV_STRICT_LOAD_SQL = f"""
    SELECT file_id, outcome, count(*) AS line_count, min(line_no) AS first_line_no,
           sum(price) FILTER (outcome = 'accepted') AS revenue
    FROM (SELECT *, CASE WHEN status <> 'ok' THEN 'bad_header'
                         WHEN len(f) <> 8 THEN 'field_count'
                         WHEN f[1] <> '' AND id IS NULL OR f[2] <> '' AND user_id IS NULL
                           OR f[4] <> '' AND product_id IS NULL OR f[6] <> '' AND price IS NULL
                         THEN 'bad_number' ELSE 'accepted' END AS outcome
          FROM {csv_events_sql(SPACES)} JOIN ({_headers_sql(SPACES)}) USING (file_id))
    GROUP BY ALL"""


def csv_to_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports to a Parquet table partitioned by month and return monthly aggregates."""
    work_dir = scratch_dir(spark, "monthly")
    restore_csv_files(
        read_table(spark, data_dir, "event_csv_lines"), f"{work_dir}/input", SPACES
    )
    events = loads.convert_csv_by_month(
        spark, f"{work_dir}/input", f"{work_dir}/events"
    )
    return events.groupBy("event_month").agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT user_id) AS unique_users"),
        F.expr("sum(price) AS revenue"),
        F.expr("min(parsed_time) AS first_time"),
        F.expr("max(parsed_time) AS last_time"),
    )


CSV_TO_MONTHLY_TABLE_SQL = f"""
    SELECT date_trunc('month', t)::DATE AS event_month, {MEASURES},
           min(t) AS first_time, max(t) AS last_time
    FROM {with_event_time_sql(csv_events_sql(SPACES))} GROUP BY ALL"""


def csv_export_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the event log through CSV; the only change is that empty strings become null."""
    path = scratch_dir(spark, "export")
    export_events(read_table(spark, data_dir, "event_log"), path)
    return read_export(spark, path)


CSV_EXPORT_READBACK_SQL = """
    SELECT id, user_id, nullif(event_type, '') AS event_type, product_id,
           nullif(category, '') AS category, price, nullif(country, '') AS country,
           nullif(event_time, '') AS event_time
    FROM event_log"""
