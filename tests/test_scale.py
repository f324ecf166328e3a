"""Tests for the physical plan properties that let the jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from shoptally.operators.repeats import flag_duplicate_candidates
from shoptally.operators.rollup import compute_dimension_rollups
from shoptally.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HotKeys,
    LookbackWindow,
    LookupTable,
    CumulativeWindow,
    range_partition,
)
from shoptally.plans import quality
from shoptally.session import using_settings
from shoptally.sources.event_csv import HEADER, read_event_csv
from shoptally.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_event,
    make_df,
    get_physical_plan,
    count_rows_read,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with using_settings(spark, settings):
        yield


def test_dimension_rollups_use_single_column_pruned_scan_without_sort(spark, tmp_path):
    (tmp_path / "events.csv").write_text(HEADER)
    plan = get_physical_plan(
        compute_dimension_rollups(read_event_csv(spark, str(tmp_path)))
    )
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "user_id:int,category:string,price:string,country:string"
    ]
    assert plan.count("Exchange") == 2 and "Sort" not in plan


def test_hot_key_is_detected_and_range_partitioned_evenly(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    hot_keys = HotKeys(df, ["key"])
    hot_df = df.where(hot_keys.is_busy)
    assert hot_keys.count == 1 and hot_df.count() == 200_000
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            range_partition(hot_df, ["key", "id"]).groupBy("range_no").count()
        )
    assert partition_sizes.agg(F.max("count")).first()[0] < 1.5 * 200_000 / 8


@pytest.mark.parametrize("depth", [1, 4, 30])
def test_range_partitioned_lookback_matches_per_key_window(spark, crowded, depth):
    def collect_preceding_ids(window):
        return {"earlier": F.collect_list("id").over(window.rowsBetween(-depth, -1))}

    df = spark.range(100).selectExpr("id", "if(id % 9 = 0, id % 2, NULL) AS key")
    window = LookbackWindow(["key"], ["id"], depth, collect_preceding_ids)
    assert_rows_equal(window.by_range(df), window.by_key(df))


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, length, is_broadcast
):
    with using_settings(spark, {BROADCAST_BYTES_SETTING: 10_000}):
        lookup = LookupTable(
            spark.range(100).selectExpr("id", f"repeat('x', {length}) AS note"), ["id"]
        )
    joined = lookup.join(spark.range(50, 500))
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_regular_join(spark, crowded, how):
    df = spark.range(300).selectExpr(
        "id", "int(nullif(if(id < 200, id % 4, id), 3)) AS key"
    )
    lookup_df = spark.range(1, 250).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        LookupTable(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )


def test_lookup_semi_join_pushes_down_id_range_filter(spark, small_dir):
    events = read_table(spark, small_dir, "event_log")
    plan = get_physical_plan(
        LookupTable(spark.range(70, 91), ["id"]).join(events, "left_semi")
    )
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,90)" in plan


def test_flags_duplicate_candidates_without_shuffle_or_false_negatives(spark):
    duplicate_ids = [-1, 5, 63, 70, 70, 130, 130, 130]
    ids = [*range(-64, 256), *duplicate_ids, None]
    flagged = flag_duplicate_candidates(
        make_df(spark, [make_event(id=event_id) for event_id in ids])
    )
    expected = [
        (event_id, event_id in duplicate_ids or event_id in range(64, 192))
        for event_id in ids
    ]
    assert_rows_equal(flagged.select("id", "repeated"), expected)
    assert "hashpartitioning" not in get_physical_plan(flagged)


@pytest.mark.parametrize("plan", [quality.event_deduplicate, quality.duplicate_impact])
def test_deduplication_scans_event_log_twice(spark, large_dir, plan):
    row_count = read_table(spark, large_dir, "event_log").count()
    assert (
        2 * row_count
        <= count_rows_read(spark, lambda: plan(spark, large_dir))
        < 2.3 * row_count
    )


def test_range_partitioned_running_totals_match_per_key_window(spark, crowded):
    df = spark.range(200).selectExpr("id", "if(id % 9 = 0, id % 2, 5) AS key")
    sparse_column = F.expr("if(id % 40 = 7, id * 37 % 101, NULL)")
    window = CumulativeWindow(
        ["key"],
        [F.desc("id")],
        sums={"total": F.col("id")},
        maxima={"top": sparse_column},
    )
    assert_rows_equal(window.by_range(df), window.by_key(df))
