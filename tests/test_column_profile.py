"""Tests for column profiling on a table too large for one task per core."""

from shoptally.operators.quality import profile_columns
from shoptally.session import using_settings
from shoptally.sources.storage import store
from tests.support import assert_rows_equal, max_task_shuffle_rows


def test_large_row_group_is_profiled_in_small_tasks(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1)
    notes_df = ids_df.selectExpr("id", "if(id % 2 = 0, string(id), NULL) AS note")
    df = store(notes_df, f"{tmp_path}/table")
    expected = [
        ("id", 20_000, 0, 20_000, 1, None),
        ("note", 20_000, 10_000, 10_000, 1, 5),
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with using_settings(spark, {"spark.shoptally.taskRows": 1_000}):
        assert (
            max_task_shuffle_rows(
                spark, lambda: assert_rows_equal(profile_columns(df), expected)
            )
            < 2_000
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
