"""Incremental updates and reconciliation of the log and derived tables from daily deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.jobs.compaction import MonthlyEventTable
from shoptally.jobs.maintenance import (
    DailyRollupTable,
    EventStore,
    IncrementalRollup,
    collect_batch_numbers,
    reconcile_correction,
)
from shoptally.operators.explain import explain_mismatch
from shoptally.operators.row_diff import classify_deliveries
from shoptally.plans import shared_sql
from shoptally.plans.shared_sql import (
    CORRECTED_LOG,
    MEASURES,
    LATEST_DELIVERIES,
    with_event_time_sql,
)
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.storage import materialize, scratch_dir
from shoptally.sources.tables import read_table


def _read_log_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "event_log"), read_table(
        spark, data_dir, "event_deliveries"
    )


def _split_into_batches(deliveries: DataFrame) -> list[DataFrame]:
    return [
        deliveries.where(F.col("batch_no") == n)
        for n in sorted(collect_batch_numbers(deliveries))
    ]


def rollup_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the country rollup incrementally and return a snapshot per appended batch."""
    event_log, deliveries = _read_log_and_deliveries(spark, data_dir)
    incremental_rollup = IncrementalRollup(spark, scratch_dir(spark, "growing-rollup"))
    incremental_rollup.load(event_log)
    for batch in _split_into_batches(deliveries):
        incremental_rollup.append(batch)
    return incremental_rollup.history.read()


ROLLUP_INCREMENTAL_REFRESH_SQL = f"""
    SELECT batch_no, country, {MEASURES}, {shared_sql.AVG_PRICE}
    FROM (SELECT DISTINCT batch_no FROM event_deliveries)
    JOIN (SELECT NULL AS since, country, user_id, price FROM event_log
          UNION ALL SELECT batch_no, country, user_id, price FROM event_deliveries)
      ON since IS NULL OR since <= batch_no
    GROUP BY ALL"""


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, upsert the deliveries by id, and return the table with each row's origin."""
    event_log, deliveries = _read_log_and_deliveries(spark, data_dir)
    event_store = EventStore(spark, scratch_dir(spark, "event-store"))
    event_store.load(event_log)
    event_store.merge(deliveries)
    return event_store.table.read().select(*EVENT_COLUMNS, "origin")


EVENT_UPSERT_SQL = f"""
    SELECT *, 'kept' AS origin FROM event_log ANTI JOIN event_deliveries USING (id)
    UNION ALL
    SELECT *, if(id IN (SELECT id FROM event_log), 'updated', 'inserted')
    FROM {LATEST_DELIVERIES}"""


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and each batch by month, compact small files, and return partition stats."""
    event_log, deliveries = _read_log_and_deliveries(spark, data_dir)
    table = MonthlyEventTable(spark, scratch_dir(spark, "monthly-events"))
    for events in (event_log, *_split_into_batches(deliveries)):
        table.append(events)
    file_counts_before = materialize(
        table.file_sizes().selectExpr("folder", "files AS files_before")
    )
    table.compact()

    file_stats = table.file_sizes().join(file_counts_before, "folder")
    totals = (
        table.read()
        .groupBy(F.col("event_month").alias("month"))
        .agg(F.expr("count(*) AS events"), *money.sum_price_components())
    )
    return file_stats.join(totals, F.expr("event_month <=> month")).select(
        *("event_month", "events", money.total().alias("revenue")),
        *(
            "files_before",
            F.col("files").alias("files_after"),
            "stored_bytes",
            "largest_bytes",
        ),
    )


def daily_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup, backfill the days affected by the deliveries, and return it."""
    event_log, deliveries = _read_log_and_deliveries(spark, data_dir)
    daily_rollup = DailyRollupTable(spark, scratch_dir(spark, "daily-rollup"))
    daily_rollup.build(event_log)
    daily_rollup.backfill(event_log, deliveries)
    return daily_rollup.read()


DAILY_ROLLUP_BACKFILL_SQL = f"""
    WITH changed AS (
        SELECT * FROM event_log SEMI JOIN event_deliveries USING (id)
        UNION ALL SELECT * FROM {LATEST_DELIVERIES})
    SELECT *, EXISTS (SELECT 1 FROM {with_event_time_sql("changed")} WHERE t::DATE = event_day) AS rewritten
    FROM (SELECT t::DATE AS event_day, country, {MEASURES}
          FROM {with_event_time_sql(CORRECTED_LOG)} WHERE t IS NOT NULL GROUP BY ALL)"""


def reconcile_product_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rollup by product and country before and after applying deliveries."""
    event_log, deliveries = _read_log_and_deliveries(spark, data_dir)
    group_keys = ["product_id", "country"]
    return reconcile_correction(
        event_log, deliveries, group_keys, scratch_dir(spark, "reconciled")
    )


RECONCILE_PRODUCT_ROLLUPS_SQL = shared_sql.compare_rollups_sql(
    "event_log", CORRECTED_LOG, ["product_id", "country"]
)


def delivery_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered row as new, resent or corrected, and list the changed columns."""
    return classify_deliveries(*_read_log_and_deliveries(spark, data_dir))


_SAME_SQL = {name: f"l.{name} IS NOT DISTINCT FROM d.{name}" for name in EVENT_COLUMNS}
_CHANGED_SQL = ", ".join(
    f"if(bool_or({predicate}), NULL, '{name}')" for name, predicate in _SAME_SQL.items()
)
DELIVERY_ROW_DIFF_SQL = f"""
    SELECT arrival_id, d.id, count(l.id) AS log_rows,
           CASE WHEN d.id IS NULL THEN 'no_id' WHEN log_rows = 0 THEN 'new'
                WHEN bool_or({" AND ".join(_SAME_SQL.values())}) THEN 'resent'
                ELSE 'corrected' END AS status,
           if(status = 'corrected', concat_ws(',', {_CHANGED_SQL}), NULL) AS changed_columns
    FROM event_deliveries d LEFT JOIN event_log l ON l.id = d.id GROUP BY arrival_id, d.id"""


def mismatch_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the few slices that account for most of the rollup changes caused by the deliveries."""
    return explain_mismatch(*_read_log_and_deliveries(spark, data_dir))


def restatement_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices of the event log that the year-end audit restated in bulk."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("event_log", "event_restatements")
    )
    return explain_mismatch(*tables)
