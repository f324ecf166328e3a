"""Test that streaming jobs match batch results regardless of input order or restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptally.functions.times import SECONDS_PER_DAY
from shoptally.plans import streams
from shoptally.plans.shared_sql import dimension_rollups_sql
from shoptally.session import using_settings
from shoptally.sources.storage import store
from shoptally.sources.tables import read_table
from shoptally.streaming.events import AbandonedCartsJob, EventDeduplicationJob
from shoptally.streaming.replay import DEFAULT_REPLAY_BATCHES, replay_table
from shoptally.streaming.rollups import CorrectedRollupJob, HourlyRollupJob, LiveRollups
from shoptally.streaming.run_monitor import RunMonitorJob
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    event_time_at,
    make_delivery,
    make_event,
    make_df,
    count_rows_read,
)

JOBS = {
    LiveRollups: ("event_log", f"FROM {dimension_rollups_sql('event_log')}"),
    HourlyRollupJob: ("event_deliveries", streams.STREAM_HOURLY_ROLLUP_SQL),
    CorrectedRollupJob: ("event_deliveries", streams.STREAM_CORRECTED_ROLLUP_SQL),
    EventDeduplicationJob: ("event_log", streams.STREAM_DISTINCT_EVENTS_SQL),
    AbandonedCartsJob: ("event_log", streams.STREAM_ABANDONED_CARTS_SQL),
    RunMonitorJob: ("run_ledger", streams.STREAM_RUN_MONITOR_SQL),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a helper that appends rows to the landing directory and runs a job to process them."""

    def append_and_process(job, df):
        df.write.parquet(f"{tmp_path}/landing", mode="append")
        job.catch_up(spark.readStream.schema(df.schema).parquet(f"{tmp_path}/landing"))

    with using_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield append_and_process


@pytest.mark.parametrize("job_class", JOBS)
def test_recovers_from_crash_between_publish_and_commit(
    spark, awkward_dir, tmp_path, feed, job_class
):
    class CrashingJob(job_class):
        def publish(self, batch_df, batch_id):
            super().publish(batch_df, batch_id)
            raise InterruptedError("lost before the commit")

    table_name, expected_sql = JOBS[job_class]
    source_df = read_table(spark, awkward_dir, table_name)
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id()), 3)
    first_df, second_df, third_df = (source_df.where(bucket == i) for i in range(3))
    path = f"{tmp_path}/job"

    feed(job_class(spark, path), first_df)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        feed(CrashingJob(spark, path), second_df)
    resumed_job = job_class(spark, path)
    feed(resumed_job, third_df)
    assert_matches_sql(resumed_job.read(), awkward_dir, expected_sql)


def test_quarantines_late_and_invalid_time_deliveries_with_reason(
    spark, tmp_path, feed
):
    def cutoff_plus(seconds):
        return NOON + timedelta(hours=72, seconds=seconds)

    job = HourlyRollupJob(spark, f"{tmp_path}/job")
    rejected = [
        make_delivery(1, received_at=cutoff_plus(1)),
        make_delivery(2, event_time="noon"),
    ]
    feed(job, make_df(spark, rejected, "event_deliveries"))
    assert job.read().isEmpty()

    accepted = [
        make_delivery(3, received_at=cutoff_plus(0)),
        make_delivery(4, received_at=cutoff_plus(-9 * SECONDS_PER_DAY)),
    ]
    feed(job, make_df(spark, accepted, "event_deliveries"))
    assert_rows_equal(job.read(), [(NOON, "DE", 2, 1, 3.0)])
    assert_rows_equal(
        job.set_aside().select("arrival_id", "reason"),
        [(1, "late"), (2, "no_valid_time")],
    )


def test_purchase_closes_carts_regardless_of_arrival_order(spark, tmp_path, feed):
    def make_cart_df(seconds):
        return make_df(
            spark,
            [make_event(event_type="add_to_cart", event_time=event_time_at(seconds))],
        )

    job = AbandonedCartsJob(spark, f"{tmp_path}/job")
    feed(job, make_cart_df(SECONDS_PER_DAY))
    assert job.read().count() == 1
    feed(
        job,
        make_df(
            spark,
            [
                make_event(
                    event_type="purchase", event_time=event_time_at(SECONDS_PER_DAY)
                )
            ],
        ),
    )
    assert job.read().isEmpty()
    feed(job, make_cart_df(0).union(make_cart_df(-1)))
    assert_rows_equal(job.read(), [(7, 5, NOON - timedelta(seconds=1), 1.5)])


def test_excludes_superseded_version_even_if_it_arrives_last(spark, tmp_path, feed):
    job = CorrectedRollupJob(spark, f"{tmp_path}/job")
    for batch_no, category, expected_category in [
        (2, "books", "books"),
        (3, "toys", "toys"),
        (1, "auto", "toys"),
    ]:
        feed(
            job,
            make_df(
                spark,
                [make_delivery(batch_no, batch_no, category=category)],
                "event_deliveries",
            ),
        )
        assert_rows_equal(job.read(), [(expected_category, 1, 1, 1.5)])


@pytest.mark.parametrize("files", [1, 40])
def test_replay_batch_count_is_independent_of_file_count(spark, tmp_path, files):
    events_df = make_df(spark, [make_event(id=i % 70) for i in range(300)])
    job = EventDeduplicationJob(spark, f"{tmp_path}/job")
    replay_table(store(events_df.repartition(files), f"{tmp_path}/log"), job)
    assert_rows_equal(job.read(), events_df.distinct())
    assert (
        len(list(tmp_path.glob("job/checkpoint/commits/[0-9]")))
        == DEFAULT_REPLAY_BATCHES
    )


class TestIncrementalBatchCost:
    MANY_FILES = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    @staticmethod
    def year(spark, **overrides):
        """Build about a year of events at ten-minute intervals, each with a unique id and user."""
        rows = (
            make_delivery(n, id=n, user_id=n, event_time=event_time_at(600 * n))
            for n in range(50_000)
        )
        return make_df(spark, (row | overrides for row in rows), "event_deliveries")

    def test_abandoned_carts(self, spark, tmp_path, feed):
        job = AbandonedCartsJob(spark, f"{tmp_path}/job")
        with using_settings(spark, self.MANY_FILES):
            feed(job, self.year(spark, event_type="add_to_cart"))
        files_before = set(job.open.files())
        feed(
            job,
            self.year(spark, event_type="purchase").where("id BETWEEN 9001 AND 9144"),
        )
        assert (
            len(files_before) >= 32 and len(files_before - set(job.open.files())) <= 2
        )
        assert job.read().count() == 50_000 - 144

    def test_corrected_rollup(self, spark, tmp_path, feed):
        job = CorrectedRollupJob(spark, f"{tmp_path}/job", range_ids=500)
        with using_settings(spark, self.MANY_FILES):
            feed(job, self.year(spark))
        files_before = set(job.current.files())
        feed(
            job,
            self.year(spark, batch_no=2, category="toys").where(
                "id = 3 OR id >= 49900"
            ),
        )
        assert (
            len(files_before) >= 32
            and len(files_before - set(job.current.files())) <= 3
        )
        assert_rows_equal(
            job.read(), [("books", 49_899, 49_899, 74_848.5), ("toys", 101, 101, 151.5)]
        )

    def test_distinct_events(self, spark, tmp_path, feed):
        job = EventDeduplicationJob(spark, f"{tmp_path}/job", range_ids=2000)
        events_df = self.year(spark).withColumn(
            "id", F.expr("if(id % 10 = 5, NULL, id)")
        )
        feed(job, events_df.where("user_id < 49999"))
        duplicate_null_id_and_new_df = events_df.where("user_id IN (0, 20005, 49999)")
        assert (
            count_rows_read(spark, lambda: feed(job, duplicate_null_id_and_new_df))
            < 4500
        )
        assert job.read().count() == 50_000

    def test_live_rollups(self, spark, tmp_path, feed):
        batch_row_counts = []

        class RowCountingJob(LiveRollups):
            def publish(self, batch_df, batch_id):
                batch_row_counts.append(batch_df.count())
                super().publish(batch_df, batch_id)

        job = RowCountingJob(spark, f"{tmp_path}/job")
        events_df = self.year(spark).withColumn("user_id", 64 * F.col("user_id"))
        feed(job, events_df)
        feed(job, events_df.where("id = 7"))
        assert batch_row_counts[-1] == 2
        assert_rows_equal(
            job.read().select("events", "unique_users"), [(50_001, 50_000)] * 2
        )
