"""Streaming jobs that maintain rollups incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.times import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    to_epoch_seconds,
    parse_timestamp,
)
from shoptally.jobs.rollup_job import read_rollups, write_rollup
from shoptally.operators import rollup, summary
from shoptally.operators.corrections import get_latest_versions
from shoptally.schemas import DELIVERY_SCHEMA, DIMENSIONS
from shoptally.sources.storage import materialize_as_parquet
from shoptally.sources.versioned import VersionedTable
from shoptally.streaming.job import IDS_PER_RANGE, BatchTable, StreamJob

_MEASURES_SCHEMA = "events bigint, unique_users bigint, revenue double"


class LiveRollups(StreamJob):
    """Maintain running ``by_country`` and ``by_category`` rollups with exact distinct user counts.

    The state store only tracks when each user was first seen for a key. A batch adds its sums and
    new users to the stored totals as deltas, so its cost is proportional to its size.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"dimension string, group_key string, {summary.TOTALS_SCHEMA}"
        self._totals = BatchTable(spark, f"{path}/totals", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit one row per key and event with its ``price``, plus one per key and new user."""
        keys = rollup.DIMENSION_KEYS
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        events_df = rollup.explode_dimensions(stream_df).withColumn(
            "arrived", F.current_timestamp()
        )
        users_df = (
            events_df.dropna(subset="user_id")
            .groupBy(*keys, "user_id")
            .agg(F.expr("min(arrived) = max(arrived) AS is_new_user"))
        )
        new_users_df = users_df.where("is_new_user").drop("user_id")
        return events_df.select(*keys, "price").unionByName(
            new_users_df, allowMissingColumns=True
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's deltas to the previous batch's totals and overwrite both rollups."""
        keys = rollup.DIMENSION_KEYS
        deltas_df = batch_df.groupBy(*keys).agg(
            F.expr("count(is_new_user) AS unique_users"),
            F.expr("count_if(is_new_user IS NULL) AS events"),
            F.expr("count(price) AS priced"),
            *money.sum_price_components(),
        )
        combined_df = deltas_df.unionByName(self._totals.read_batch(batch_id - 1))
        totals_df = combined_df.groupBy(*keys).agg(
            *summary.sums(["unique_users"]), *summary.sums()
        )
        self._totals.append(totals_df, batch_id)
        measures_df = summary.finalize_totals(self._totals.read_batch(batch_id), keys)
        for dimension in DIMENSIONS:
            write_rollup(measures_df.orderBy(*keys), dimension, self.path)

    def read(self) -> DataFrame:
        """Read both rollups as one DataFrame."""
        return read_rollups(self.spark, self.path)


class HourlyRollupJob(StreamJob):
    """Maintain hourly country totals of deliveries that are at most ``max_lateness_hours`` late.

    Lateness is each row's ``received_at`` minus its event time. A watermark would make the result
    depend on read order, and would drop the late rows that this job quarantines.
    """

    KEYS = ("hour", "country")

    def __init__(
        self, spark: SparkSession, path: str, max_lateness_hours: int = 72
    ) -> None:
        super().__init__(spark, path)
        self._patience_hours = max_lateness_hours
        key_schema = "hour bigint, country string"
        self._refused = BatchTable(
            spark, f"{path}/set_aside", f"{DELIVERY_SCHEMA}, reason string"
        )
        self._summaries = BatchTable(
            spark, f"{path}/summaries", f"{key_schema}, {summary.SUMMARY_SCHEMA}"
        )
        self._totals = VersionedTable(
            spark, f"{path}/hourly", f"{key_schema}, {_MEASURES_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add each delivery's epoch ``hour`` and its rejection ``reason`` (null if accepted)."""
        reason_sql = f"""CASE WHEN time IS NULL THEN 'no_valid_time'
            WHEN received_at - time > INTERVAL {self._patience_hours} HOURS THEN 'late' END"""
        hour = F.floor(to_epoch_seconds(F.col("time")) / SECONDS_PER_HOUR)
        parsed_df = stream_df.withColumn("time", parse_timestamp())
        return parsed_df.withColumns({"hour": hour, "reason": F.expr(reason_sql)}).drop(
            "time"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's summary and recompute the hours it spans from their summaries."""
        self._refused.append(
            batch_df.where("reason IS NOT NULL").drop("hour"), batch_id
        )
        accepted_df = batch_df.where("reason IS NULL")
        self._summaries.append(summary.summarize(accepted_df, self.KEYS), batch_id)
        summaries_df = self._summaries.read()
        batch_summary_df = summaries_df.where(F.col("stream_batch") == batch_id)
        min_hour, max_hour = batch_summary_df.agg(F.min("hour"), F.max("hour")).first()
        affected_df = summaries_df.where(F.col("hour").between(min_hour, max_hour))
        totals_df = summary.finalize_summary(
            summary.merge(affected_df, self.KEYS), self.KEYS
        )
        self._totals.replace(affected_df.select("hour"), totals_df)

    def read(self) -> DataFrame:
        """Read the hourly rollup."""
        totals_df = self._totals.read().withColumn(
            "hour", from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR)
        )
        return totals_df.withColumnRenamed("hour", "hour_start")

    def set_aside(self) -> DataFrame:
        """Read the quarantined deliveries with their ``reason``: late or no_valid_time."""
        return self._refused.read().drop("stream_batch")


class CorrectedRollupJob(StreamJob):
    """Maintain the category rollup over the latest version of each delivered event.

    Versions are stored sorted by id, with a mergeable summary per range of ``range_ids`` ids. A
    batch rewrites and summarizes only the ranges it touches, and the rollup merges the summaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, range_ids: int = IDS_PER_RANGE
    ) -> None:
        super().__init__(spark, path)
        self._range_ids = range_ids
        version_schema = f"{DELIVERY_SCHEMA}, id_range bigint"
        summary_schema = f"id_range bigint, category string, {summary.SUMMARY_SCHEMA}"
        self.current = VersionedTable(
            spark, f"{path}/current", version_schema, ordered_by="id"
        )
        self._summaries = VersionedTable(
            spark, f"{path}/ranges", summary_schema, ordered_by="id_range"
        )
        self._rollup = VersionedTable(
            spark, f"{path}/by_category", f"category string, {_MEASURES_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop deliveries with a null id and add the ``id_range`` column."""
        valid_df = stream_df.where("id IS NOT NULL")
        return valid_df.selectExpr("*", f"id DIV {self._range_ids} AS id_range")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch into the table of current versions and publish the rollup."""
        id_ranges_df = batch_df.select("id_range")

        def merge_and_summarize(existing_df: DataFrame) -> DataFrame:
            latest_df = materialize_as_parquet(
                get_latest_versions(existing_df.unionByName(batch_df))
            )
            self._summaries.replace(
                id_ranges_df, summary.summarize(latest_df, ["id_range", "category"])
            )
            return latest_df

        self.current.merge(id_ranges_df, merge_and_summarize)
        merged_df = summary.merge(self._summaries.read(), ["category"])
        self._rollup.overwrite(summary.finalize_summary(merged_df, ["category"]))

    def read(self) -> DataFrame:
        """Read the category rollup."""
        return self._rollup.read()
