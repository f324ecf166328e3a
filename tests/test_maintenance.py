"""Tests for incremental table updates: out-of-order batches, idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptally.functions.times import SECONDS_PER_DAY
from shoptally.jobs.maintenance import (
    DailyRollupTable,
    EventStore,
    IncrementalRollup,
    reconcile_correction,
)
from shoptally.plans.deliveries import EVENT_UPSERT_SQL, ROLLUP_INCREMENTAL_REFRESH_SQL
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    event_time_at,
    make_delivery,
    make_event,
    make_df,
    stop_publishing,
)


@pytest.fixture
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "event_log")


@pytest.fixture
def deliveries(spark, awkward_dir):
    return read_table(spark, awkward_dir, "event_deliveries")


def test_incremental_rollup_resumes_after_interrupted_append(
    spark, log, deliveries, awkward_dir, tmp_path
):
    rollup = IncrementalRollup(spark, str(tmp_path))
    rollup.load(log)
    assert rollup.append(deliveries.where("batch_no = -1")) == [-1]
    with stop_publishing():
        rollup.append(deliveries.where("batch_no = 0"))
    assert_rows_equal(rollup.history.read().select("batch_no").distinct(), [(-1,)])

    resumed = IncrementalRollup(spark, str(tmp_path))
    assert resumed.append(deliveries.where("batch_no <= 0")) == [0]
    assert resumed.append(deliveries.where("batch_no > 0")) == [2, 10]
    assert resumed.append(deliveries) == []
    assert_matches_sql(
        resumed.history.read(), awkward_dir, ROLLUP_INCREMENTAL_REFRESH_SQL
    )


def test_merge_is_order_independent_and_idempotent(
    spark, log, deliveries, awkward_dir, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    store.load(log)
    with stop_publishing():
        store.merge(deliveries)
    assert_rows_equal(store.table.read().select(*EVENT_COLUMNS), log)

    for batch_no in (2, -1, 10, 0, 2):
        store.merge(deliveries.where(F.col("batch_no") == batch_no))
    merged = store.table.read().select(*EVENT_COLUMNS, "origin")
    assert_matches_sql(merged, awkward_dir, EVENT_UPSERT_SQL)
    quarantined = spark.read.parquet(store.quarantine_path).select(*deliveries.columns)
    assert_rows_equal(quarantined, deliveries.where("id IS NULL"))


def test_backfill_rewrites_only_affected_partitions(spark, tmp_path):
    def get_file_mtimes(day):
        partition_dir = tmp_path / f"event_day=2024-06-0{day}"
        return {path.name: path.stat().st_mtime_ns for path in partition_dir.iterdir()}

    events = make_df(
        spark,
        [
            make_event(id=day, event_time=event_time_at(day * SECONDS_PER_DAY))
            for day in range(3)
        ],
    )
    correction = make_df(
        spark,
        [make_delivery(1, id=0, event_time=event_time_at(2 * SECONDS_PER_DAY))],
        "event_deliveries",
    )
    daily_rollup = DailyRollupTable(spark, str(tmp_path))
    daily_rollup.build(events)
    mtimes_before = get_file_mtimes(2)

    for _ in range(2):
        assert daily_rollup.backfill(events, correction) == [
            date(2024, 6, 1),
            date(2024, 6, 3),
        ]
        assert_rows_equal(
            daily_rollup.read(),
            [
                (date(2024, 6, 2), "DE", 1, 1, 1.5, False),
                (date(2024, 6, 3), "DE", 2, 1, 3.0, True),
            ],
        )
    assert get_file_mtimes(2) == mtimes_before


def test_backfill_handles_boundary_dates(spark, tmp_path):
    days = [date.min, date(1582, 10, 10), date.max]
    delivery_rows = [
        make_delivery(n, id=n, event_time=f"{day}T23:59:59")
        for n, day in enumerate(days)
    ]
    events = make_df(spark, [])
    daily_rollup = DailyRollupTable(spark, str(tmp_path))
    daily_rollup.build(events)
    assert (
        daily_rollup.backfill(events, make_df(spark, delivery_rows, "event_deliveries"))
        == days
    )
    assert_rows_equal(
        daily_rollup.read(), [(day, "DE", 1, 1, 1.5, True) for day in days]
    )


def test_reconciliation_computes_and_overwrites_verdict(spark, tmp_path):
    def reconcile(price):
        correction = make_df(spark, [make_delivery(1, price=price)], "event_deliveries")
        reconcile_correction(
            make_df(spark, [make_event(price=1.5)]),
            correction,
            ["country"],
            str(tmp_path),
        )
        [verdict] = spark.read.parquet(f"{tmp_path}/verdict").collect()
        return verdict.match_keys, verdict.differs_keys, verdict.all_match

    assert reconcile(1.5) == (1, 0, True)
    assert reconcile(1.51) == (0, 1, False)
