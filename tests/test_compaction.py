"""Tests that compaction rewrites files without changing rows, even when interrupted."""

from unittest.mock import patch

import pytest

from shoptally.jobs.compaction import MonthlyEventTable
from shoptally.plans.deliveries import event_table_compaction
from shoptally.plans.shared_sql import COLUMNS, with_event_time_sql
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.storage import Folder
from shoptally.sources.synthetic import generate_synthetic_events
from tests.support import assert_rows_equal, connect_duckdb, make_event, make_df

JANUARY, JULY, NULL_MONTH = (
    f"event_month={month}"
    for month in ("2024-01-01", "2024-07-01", "__HIVE_DEFAULT_PARTITION__")
)


def get_file_mtimes(table_dir):
    return {
        path: path.stat().st_mtime_ns for path in table_dir.glob("event_month=*/part-*")
    }


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one file for June and three each for the July and null partitions."""
    table = MonthlyEventTable(spark, str(tmp_path))
    table.append(make_df(spark, [make_event()]))
    for _ in range(3):
        table.append(
            make_df(
                spark,
                [
                    make_event(event_time="2024-07-31T23:59:59"),
                    make_event(event_time=""),
                ],
            )
        )
    return table


def test_compaction_skips_well_sized_partitions_and_is_idempotent(
    spark, table, tmp_path
):
    table.append(
        generate_synthetic_events(spark, 100_000)
        .where("event_time < '2024-02'")
        .coalesce(1)
    )
    rows = table.read().collect()
    mtimes_before = get_file_mtimes(tmp_path)
    assert table.compact(40_000) == [JANUARY, JULY, NULL_MONTH]
    assert_rows_equal(table.read(), rows)
    for stats in table.file_sizes().collect():
        assert (
            stats.files <= -(-stats.stored_bytes // 20_000)
            and stats.largest_bytes <= 80_000
        )
    mtimes_after = get_file_mtimes(tmp_path)
    assert len(mtimes_before.items() & mtimes_after.items()) == 1
    assert table.compact(40_000) == [] and get_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize("renames", range(4))
def test_rerun_after_interruption_does_not_lose_or_duplicate_rows(
    spark, table, renames
):
    rows = table.read().drop("event_month").collect()
    renames_left = [renames]
    original_publish = Folder.publish

    def publish_or_fail(*args):
        renames_left[0] -= 1
        if renames_left[0] < 0:
            raise InterruptedError
        return original_publish(*args)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        InterruptedError
    ):
        table.compact()
    new_event = make_event(id=9, event_time="2024-07-01T00:00:00")
    table.append(make_df(spark, [new_event]))
    table.compact()
    assert_rows_equal(table.read().select(*EVENT_COLUMNS), [*rows, new_event.values()])
    assert_rows_equal(table.file_sizes().select("files"), [(1,)] * 3)


def test_rejects_target_size_smaller_than_empty_file(table):
    with pytest.raises(ValueError, match="cannot be cut"):
        table.compact(900)
    assert table.read().count() == 7


def test_compaction_report_covers_log_and_all_deliveries(spark, awkward_dir):
    union_sql = with_event_time_sql(
        f"(FROM event_log UNION ALL SELECT {COLUMNS} FROM event_deliveries)"
    )
    expected_sql = f"SELECT date_trunc('month', t)::DATE, count(*), sum(price), 1 FROM {union_sql} GROUP BY 1"
    report_df = event_table_compaction(spark, awkward_dir)
    actual_df = report_df.select("event_month", "events", "revenue", "files_after")
    assert_rows_equal(
        actual_df, connect_duckdb(awkward_dir).sql(expected_sql).fetchall()
    )
    assert report_df.where(
        "files_before < 1 OR stored_bytes != largest_bytes"
    ).isEmpty()
