"""Plans that run each streaming job by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans import shared_sql
from shoptally.plans.shared_sql import MEASURES, PRODUCT_EVENTS, csv_events_sql
from shoptally.sources.csv_lines import SPACES
from shoptally.sources.storage import scratch_dir
from shoptally.sources.tables import read_table
from shoptally.streaming.events import AbandonedCartsJob, EventDeduplicationJob
from shoptally.streaming.job import StreamJob
from shoptally.streaming.replay import replay_csv_lines, replay_table
from shoptally.streaming.rollups import CorrectedRollupJob, HourlyRollupJob, LiveRollups
from shoptally.streaming.run_monitor import RunMonitorJob


def _replay_and_read(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    job = job_class(spark, scratch_dir(spark, "stream"))
    replay_table(read_table(spark, data_dir, table), job)
    return job.read()


def stream_csv_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the country and category rollups as CSV exports arrive in a directory."""
    job = LiveRollups(spark, scratch_dir(spark, "stream"))
    replay_csv_lines(read_table(spark, data_dir, "event_csv_lines"), job)
    return job.read()


STREAM_CSV_ROLLUPS_SQL = f"""
    WITH events AS {csv_events_sql(SPACES)} SELECT * FROM {shared_sql.dimension_rollups_sql("events")}"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries by hour and country, dropping those more than 72 hours late."""
    return _replay_and_read(HourlyRollupJob, spark, data_dir, "event_deliveries")


STREAM_HOURLY_ROLLUP_SQL = f"""
    SELECT date_trunc('hour', t) AS hour_start, country, {MEASURES}
    FROM {shared_sql.with_event_time_sql("event_deliveries")}
    WHERE received_at <= t + INTERVAL 72 HOURS GROUP BY ALL"""


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event log as a stream, deduplicating on all columns."""
    return _replay_and_read(EventDeduplicationJob, spark, data_dir, "event_log")


STREAM_DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM event_log"


def stream_corrected_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category rollup over the latest version of each delivered event."""
    return _replay_and_read(CorrectedRollupJob, spark, data_dir, "event_deliveries")


STREAM_CORRECTED_ROLLUP_SQL = f"""
    SELECT category, {MEASURES} FROM {shared_sql.LATEST_DELIVERIES} GROUP BY category"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event log and return carts with no matching purchase within 24 hours."""
    return _replay_and_read(AbandonedCartsJob, spark, data_dir, "event_log")


STREAM_ABANDONED_CARTS_SQL = f"""
    WITH events AS {PRODUCT_EVENTS}
    SELECT user_id, product_id, t AS cart_time, max(price) AS price
    FROM events c
    WHERE event_type = 'add_to_cart' AND NOT EXISTS (
        SELECT 1 FROM events p
        WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
          AND p.t BETWEEN c.t AND c.t + INTERVAL 86400 SECONDS)
    GROUP BY ALL"""


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return each directory's local vs. cluster comparison result."""
    return _replay_and_read(RunMonitorJob, spark, data_dir, "run_ledger")


STREAM_RUN_MONITOR_SQL = f"""
    WITH pairs AS {shared_sql.LEDGER_PAIRS}
    SELECT results_dir, left_id AS local_run_id, right_id AS cluster_run_id,
           count(status) AS compared_keys, count(*) FILTER (status <> 'match') AS mismatches,
           mismatches = 0 AS all_match
    FROM pairs LEFT JOIN {shared_sql.compare_runs_sql("run_ledger", "pairs")} USING (left_id, right_id)
    GROUP BY results_dir, left_id, right_id"""
