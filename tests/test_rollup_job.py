"""Tests for the rollup job's output, run records and failure recovery."""

import json
import re
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally.jobs.rollup_job import RollupJob
from shoptally.schemas import RECORDED_SETTINGS, RUN_FIELDS
from shoptally.session import using_settings
from shoptally.sources.event_csv import HEADER, read_event_csv
from shoptally.sources.run_records import append_run_record
from tests.support import assert_rows_equal, make_event, make_df

# Synthetic data: an empty price, a non-numeric price, a truncated row and an overflowing user_id.
MALFORMED_CSV = f"""{HEADER}
1,1,view,5,books,1.50,RU,2024-01-01T00:00:00
2,1,click,5,игрушки,,RU,x
3,,click,5,игрушки,bad,,x
4,2,view,1

5,99999999999,view,1,игрушки,2.0,US,x
"""


@pytest.fixture
def job(spark, tmp_path):
    return RollupJob(spark, f"{tmp_path}/output", f"{tmp_path}/deep/results")


@pytest.fixture
def damaged_csv(tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(MALFORMED_CSV, encoding="utf-8")
    return str(path)


def read_stored_rollup(job: RollupJob, dimension: str) -> list[dict]:
    """Read a stored rollup, preserving part-file and row order."""
    files = sorted(Path(job.output_dir, f"by_{dimension}").glob("part-*"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_malformed_rows_are_counted_and_run_record_matches_output(job, damaged_csv):
    start_time = int(time.time())
    run = job.run(damaged_csv)
    record = json.loads(Path(run.record_path).read_text(encoding="utf-8"))

    assert [tuple(row.values()) for row in read_stored_rollup(job, "country")] == [
        (None, 2, 1, None, None),
        ("RU", 2, 1, 1.5, 1.5),
        ("US", 1, 0, 2.0, 2.0),
    ]
    assert [tuple(row.values()) for row in read_stored_rollup(job, "category")] == [
        (None, 1, 1, None),
        ("books", 1, 1, 1.5),
        ("игрушки", 3, 1, 2.0),
    ]
    assert list(record) == list(RUN_FIELDS)
    assert record["by_country"] == read_stored_rollup(job, "country")
    assert record["by_category"] == read_stored_rollup(job, "category")
    assert (record["mode"], record["master"], record["input"]) == (
        "local",
        "local[*]",
        damaged_csv,
    )
    assert record["total_rows"] == run.total_rows == 5
    assert 0 < record["wall_clock_sec"] == round(run.wall_clock_sec, 2)
    assert tuple(record["effective_config"]) == RECORDED_SETTINGS
    assert record["effective_config"]["spark.cores.max"] == "<default>"
    assert int(re.fullmatch(r".*/local_(\d+)\.json", run.record_path)[1]) >= start_time


def test_output_and_run_record_are_sorted_and_preview_has_twenty_rows(spark, job):
    countries = [None, *(f"{n:03}" for n in range(300))]
    events = make_df(
        spark, [make_event(country=country) for country in reversed(countries)]
    )
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with using_settings(spark, no_coalescing | {"spark.sql.shuffle.partitions": 5}):
        run = job.run("events", lambda spark, path: events)
    record = json.loads(Path(run.record_path).read_text())

    assert [row["country"] for row in read_stored_rollup(job, "country")] == countries
    assert [entry["country"] for entry in record["by_country"]] == countries
    assert [row.country for row in run.previews["by_country"]] == countries[:20]
    assert record["effective_config"]["spark.sql.shuffle.partitions"] == "5"


def test_interrupted_run_writes_no_record_and_rerun_recovers(spark, job, damaged_csv):
    class InterruptedRollupJob(RollupJob):
        def store(self, rollups, dimension):
            if dimension == "category":
                raise InterruptedError
            super().store(rollups, dimension)

    def read_single_event(spark, path):
        return make_df(spark, [make_event()])

    first_run = job.run(damaged_csv)
    with pytest.raises(InterruptedError):
        InterruptedRollupJob(spark, job.output_dir, job.results_dir).run(
            "events", read_single_event
        )
    assert list(Path(job.results_dir).glob("*.json")) == [Path(first_run.record_path)]

    job.run("events", read_single_event)
    expected = [
        ("country", "DE", 1, 1, 1.5, 1.5),
        ("category", "books", 1, 1, 1.5, None),
    ]
    assert_rows_equal(job.read(), expected)
    assert len(list(Path(job.results_dir).glob("*.json"))) == 2


def test_run_records_written_in_same_second_do_not_collide(spark, tmp_path):
    paths = [
        append_run_record(
            spark, str(tmp_path), {"mode": "yarn", "total_rows": row_count}, {}
        )
        for row_count in range(4)
    ]
    assert paths == sorted(set(paths))
    assert [json.loads(Path(path).read_text())["total_rows"] for path in paths] == [
        0,
        1,
        2,
        3,
    ]


def test_header_validation_fails_before_output_is_overwritten(
    job, damaged_csv, tmp_path
):
    job.run(damaged_csv)
    rows_before = job.read().collect()
    reordered_csv = tmp_path / "reordered.csv"
    reordered_csv.write_text(
        ",".join(reversed(HEADER.split(","))) + "\nx,RU,1.5,books,5,view,1,1\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        job.run(str(reordered_csv), partial(read_event_csv, check_header=True))
    assert_rows_equal(job.read(), rows_before)


def test_single_crlf_file_is_split_across_partitions(spark, tmp_path):
    lines = [HEADER, *(f"{2**40 + n},{n},view,5,books,0.1,DE,t" for n in range(5000))]
    (tmp_path / "events.csv").write_bytes("\r\n".join(lines).encode())
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        events = read_event_csv(spark, str(tmp_path))
        assert events.selectExpr("spark_partition_id()").distinct().count() > 5
        expected = [(2**40 + n, "t") for n in range(5000)]
        assert_rows_equal(events.select("id", "event_time"), expected)
