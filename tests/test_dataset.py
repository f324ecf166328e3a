"""Tests for the synthetic event log's distribution, determinism and size on disk."""

import csv

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptally.jobs.dataset import (
    GIB,
    estimate_row_count,
    write_events,
    write_events_to_size,
)
from shoptally.operators.quality import add_validation_errors
from shoptally.operators.uniformity import check_uniformity
from shoptally.plans import job_runs
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.event_csv import export_events, read_export
from shoptally.sources.synthetic import DOCUMENTED_VALUES, generate_synthetic_events
from shoptally.sources.tables import read_table
from tests.support import assert_rows_equal, connect_duckdb, make_event, make_df


def read_csv_ids(csv_dir) -> list[int]:
    """Read the sorted ids without Spark, asserting that every file starts with the header."""
    ids = []
    for path in csv_dir.glob("part-*"):
        header, *rows = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert tuple(header) == EVENT_COLUMNS
        ids += [int(row[0]) for row in rows]
    return sorted(ids)


def test_generated_events_are_valid_and_uniform(spark, small_dir):
    row_count = read_table(spark, small_dir, "event_log").count()
    events_df = job_runs.generate_event_csv(spark, small_dir)
    assert_rows_equal(
        events_df.select("id"), [(event_id,) for event_id in range(1, row_count + 1)]
    )
    assert (
        add_validation_errors(events_df, DOCUMENTED_VALUES)
        .where("faults != 'none'")
        .isEmpty()
    )
    assert events_df.where("price != round(price, 2)").isEmpty()

    buckets = check_uniformity(events_df, DOCUMENTED_VALUES).toPandas()
    assert list(buckets.groupby("column_name").events.sum()) == [row_count] * 7
    assert buckets.deviations.abs().max() < 4.5


def test_columns_are_statistically_independent(spark):
    events_df = generate_synthetic_events(spark, 200_000)
    binary_splits = [
        F.col("user_id") % 2,
        F.col("product_id") % 2,
        F.col("price") > 500,
    ]
    counts = (
        events_df.groupBy(*DOCUMENTED_VALUES, *binary_splits)
        .count()
        .toPandas()["count"]
    )
    num_cells, expected = 4 * 10 * 5 * 8, 125
    chi_square = ((counts - expected) ** 2 / expected).sum()
    assert (
        len(counts) == num_cells
        and abs(chi_square - num_cells) < 5 * (2 * num_cells) ** 0.5
    )


def test_rows_are_deterministic_for_id_and_seed(spark):
    subset_df = generate_synthetic_events(spark, 50, first_id=70_001)
    assert_rows_equal(
        subset_df,
        generate_synthetic_events(spark, 100_000).where("id BETWEEN 70001 AND 70050"),
    )
    assert subset_df.intersect(
        generate_synthetic_events(spark, 50, seed=1, first_id=70_001)
    ).isEmpty()


def test_write_events_overwrites_larger_dataset(spark, tmp_path):
    write_events(spark, str(tmp_path), 50_000)
    assert read_csv_ids(tmp_path) == list(range(1, 50_001))
    write_events(spark, str(tmp_path), 3)
    assert read_csv_ids(tmp_path) == [1, 2, 3]


@pytest.mark.parametrize("target", [0, 100, 5_000, 3 * 2**20])
def test_output_reaches_target_size_with_bounded_overshoot(spark, tmp_path, target):
    allowed_values = DOCUMENTED_VALUES | {"category": ["a", 'дом, "сад"']}
    written_bytes = write_events_to_size(
        spark, str(tmp_path), target / GIB, allowed_values
    )
    assert written_bytes == sum(path.stat().st_size for path in tmp_path.glob("part-*"))
    assert target <= written_bytes <= 1.05 * target + 1000
    ids = read_csv_ids(tmp_path)
    assert ids == list(range(1, len(ids) + 1))


def test_generate_csv_to_size_matches_export_size_deterministically(spark, small_dir):
    size_sql = "SELECT sum(strlen(line_text) + 1) FROM event_csv_lines"
    [(target,)] = connect_duckdb(small_dir).sql(size_sql).fetchall()
    row, rerun_row = (
        job_runs.generate_csv_to_size(spark, small_dir).first() for _ in range(2)
    )
    assert row == rerun_row
    assert (row.target_bytes, row.target_gib) == (target, target / 2**30)
    assert target <= row.written_bytes <= 1.05 * target
    assert (row.min_id, row.max_id) == (1, row.total_rows)


@given(size=st.integers(1, 200_000), width=st.integers(1, 80))
def test_estimate_row_count_accounts_for_growing_id_length(size, width):
    row_sizes = [
        width + len(str(event_id))
        for event_id in range(1, estimate_row_count(size, width) + 1)
    ]
    assert sum(row_sizes[:-1]) < size <= sum(row_sizes)


def test_rejects_field_without_allowed_values(spark):
    with pytest.raises(ValueError, match="country"):
        generate_synthetic_events(spark, 1, DOCUMENTED_VALUES | {"country": []})


def test_export_round_trips_special_characters_and_extreme_numbers(spark, tmp_path):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        " ",
        "\t",
        "\n",
        "a\r\nb",
        "a\r",
        "\n\n#",
        "null",
        "é" * 9000,
    ]
    events = [make_event(category=text, event_time=text) for text in texts]
    events += [
        make_event(id=2**63 - 1, user_id=-(2**63), price=price)
        for price in (5e-324, 0.1 + 0.2)
    ]
    export_events(make_df(spark, events), str(tmp_path))
    assert_rows_equal(read_export(spark, str(tmp_path)), make_df(spark, events))


def test_export_splits_large_partition_into_files_with_headers(spark, tmp_path):
    template_df = make_df(spark, [make_event(category="two\nlines")]).drop("id")
    events_df = template_df.selectExpr("explode(sequence(1L, 500001L)) AS id", "*")
    export_events(events_df, str(tmp_path))
    first_file, last_file = sorted(tmp_path.glob("part-*"))
    assert first_file.read_bytes().count(b"\n") == 1 + 2 * 500_000
    assert_rows_equal(
        read_export(spark, str(last_file)), events_df.where("id = 500001")
    )


def test_run_in_empty_workspace_reports_all_events(spark, tiny_dir):
    row_count = read_table(spark, tiny_dir, "event_log").count()
    assert_rows_equal(
        job_runs.default_workspace_run(spark, tiny_dir),
        [
            ("dataset", "data/big_dataset.csv", row_count, row_count),
            ("by_country", "results/by_country", row_count, 5),
            ("by_category", "results/by_category", row_count, 10),
            ("local_record", "results/local_*.json", row_count, 15),
            ("cluster_record", "results/cluster_*.json", row_count, 15),
            ("report", "report/spark_results_table.md", row_count, 15),
        ],
    )
