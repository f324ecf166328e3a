"""Tables maintained incrementally as deliveries arrive, at a cost proportional to the changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.times import (
    collect_distinct_days,
    filter_by_days,
    with_event_day,
)
from shoptally.operators.corrections import (
    VALUE_COLUMNS,
    Correction,
    compare_before_and_after,
)
from shoptally.operators.reconcile import verdict
from shoptally.operators.rollup import compute_rollup
from shoptally.operators.summary import (
    SUMMARY_SCHEMA,
    compute_cumulative_rollups,
    summarize,
)
from shoptally.schemas import EVENT_SCHEMA
from shoptally.sources.storage import (
    materialize,
    read_parquet,
    overwrite_partitions,
    overwrite_table,
    store,
)
from shoptally.sources.versioned import VersionedTable


class IncrementalRollup:
    """Incremental country rollup of an append-only log, exact after every batch.

    Each load writes a mergeable summary under ``state``, so raw events are read only once.
    ``history`` holds the rollup after each batch and also tracks which batches have been applied.
    """

    STATE_SCHEMA = f"country string, {SUMMARY_SCHEMA}, batch_no int"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._state = f"{path}/state"
        self.history = VersionedTable(
            spark,
            f"{path}/history",
            "batch_no int, country string, events bigint, unique_users bigint, "
            "revenue double, avg_price double",
        )

    def load(self, events_df: DataFrame) -> None:
        """Write the state for the initial load, using a null batch number."""
        self._store_summary(events_df.withColumn("batch_no", F.lit(None).cast("int")))

    def append(self, deliveries_df: DataFrame) -> list[int]:
        """Apply the pending batches in ``deliveries_df`` and return their batch numbers.

        Batches must be complete. Any number of them is processed in a single pass. A batch counts
        as applied once its rollup is published; a failure before that leaves a summary that the
        retry overwrites. Stored rollups for lower batch numbers are unchanged.
        """
        applied = collect_batch_numbers(self.history.read())
        pending = sorted(collect_batch_numbers(deliveries_df) - applied)
        if pending:
            self._store_summary(deliveries_df.where(F.col("batch_no").isin(pending)))
            state_df = read_parquet(self._spark, self._state, self.STATE_SCHEMA)
            rollups_df = compute_cumulative_rollups(
                state_df, ["country"], sorted({*applied, *pending}), pending[0]
            )
            rollups_df = materialize(rollups_df)
            self.history.replace(rollups_df.select("batch_no"), rollups_df)
        return pending

    def _store_summary(self, events_df: DataFrame) -> None:
        overwrite_partitions(
            summarize(events_df, ["batch_no", "country"]), self._state, "batch_no"
        )


def collect_batch_numbers(df: DataFrame) -> set[int]:
    """Collect the distinct ``batch_no`` values. There is only one batch per day."""
    return {row.batch_no for row in df.select("batch_no").distinct().collect()}


class EventStore:
    """Event table that upserts late, redelivered and corrected rows by id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{EVENT_SCHEMA}, origin string, batch_no int, arrival_id bigint"
        self.table = VersionedTable(spark, f"{path}/events", schema, ordered_by="id")
        self.quarantine_path = f"{path}/quarantine"

    def load(self, events_df: DataFrame) -> None:
        """Initialise the table from an event log, overwriting any existing rows."""
        null_delivery_cols = ["int(NULL) AS batch_no", "bigint(NULL) AS arrival_id"]
        self.table.overwrite(
            events_df.selectExpr("*", "'kept' AS origin", *null_delivery_cols)
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert complete batches and quarantine rows with a null id.

        Each stored row records its source delivery, so batches can be merged in any order, together
        or repeatedly: the row with the highest batch and arrival number is always kept.
        """
        overwrite_partitions(
            deliveries_df.where("id IS NULL"), self.quarantine_path, "batch_no"
        )
        incoming_df = deliveries_df.where("id IS NOT NULL").withColumn(
            "origin", F.lit("inserted")
        )

        def resolve_conflicts(existing_df: DataFrame) -> DataFrame:
            version = F.struct("batch_no", "arrival_id", *VALUE_COLUMNS)
            latest_df = (
                existing_df.unionByName(incoming_df.select(*existing_df.columns))
                .groupBy("id")
                .agg(
                    F.max(version).alias("winner"),
                    F.expr(
                        "if(every(origin = 'inserted'), 'inserted', 'updated') AS origin"
                    ),
                )
            )
            return latest_df.select("id", "winner.*", "origin")

        self.table.merge(incoming_df.select("id"), resolve_conflicts)


class DailyRollupTable:
    """Rollup by day and country, partitioned by day."""

    SCHEMA = (
        "country string, events bigint, unique_users bigint, revenue double, rewritten boolean, "
        "event_day date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        """Read the stored rollup. ``rewritten`` marks the days overwritten by a backfill."""
        df = read_parquet(self._spark, self._path, self.SCHEMA)
        return df.select("event_day", *df.columns[:-1])

    def build(self, events_df: DataFrame) -> None:
        """Overwrite the table with the rollup of all events that have a valid timestamp."""
        overwrite_table(
            self._by_day(with_event_day(events_df), rewritten=False),
            self._path,
            "event_day",
        )

    def backfill(self, events_df: DataFrame, deliveries_df: DataFrame) -> list[date]:
        """Recompute and return the days where the deliveries add or remove events.

        ``events_df`` is the event log before these deliveries, including earlier corrections.
        All other partitions are left untouched.
        """
        correction = Correction(events_df, deliveries_df)
        affected_days = collect_distinct_days(with_event_day(correction.changes()))
        if not affected_days:
            return []
        recomputed_df = materialize(
            self._by_day(
                filter_by_days(correction.corrected(), affected_days), rewritten=True
            )
        )
        overwrite_partitions(recomputed_df, self._path, "event_day")
        for empty_day in affected_days - collect_distinct_days(recomputed_df):
            overwrite_table(
                recomputed_df.drop("event_day").limit(0),
                f"{self._path}/event_day={empty_day}",
            )
        return sorted(affected_days)

    def _by_day(self, events_df: DataFrame, rewritten: bool) -> DataFrame:
        """Compute the daily rollup, repartitioned across all cores with each day in one task."""
        daily_df = compute_rollup(events_df, ["event_day", "country"]).drop("avg_price")
        repartitioned_df = daily_df.repartition(
            self._spark.sparkContext.defaultParallelism, "event_day"
        )
        return repartitioned_df.withColumn("rewritten", F.lit(rewritten))


def reconcile_correction(
    events_df: DataFrame, deliveries_df: DataFrame, keys: Sequence[str], report_dir: str
) -> DataFrame:
    """Compare the event log's rollup by ``keys`` before and after applying the deliveries.

    Overwrites ``comparison`` and ``verdict`` in ``report_dir`` and returns the comparison.
    """
    comparison_df = compare_before_and_after(Correction(events_df, deliveries_df), keys)
    stored_df = store(comparison_df, f"{report_dir}/comparison")
    overwrite_table(verdict(stored_df), f"{report_dir}/verdict")
    return stored_df
