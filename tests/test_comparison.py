"""Tests for the comparison job over on-disk run records and for the key reconciliation rules."""

import json

import pytest

from shoptally.jobs.comparison import SUMMARY_FILE, ComparisonJob, compare_setups
from shoptally.operators.markdown import NO_RECORDS_MESSAGE
from shoptally.operators.reconcile import compare_rollups, verdict
from shoptally.plans import run_files
from shoptally.sources.synthetic import generate_synthetic_events
from shoptally.sources.tables import table_path
from tests.support import assert_rows_equal, connect_duckdb, write_tables

EXPECTED_PAGE = r"""# Runs in {directory}

## Latest runs

| mode | master | wall clock | rows | file |
|---|---|---|---|---|
| local | host | 4521.50 sec (≈ 75.4 min) | 1,234,567 | local_200.json |
| yarn | host | 3000.00 sec (≈ 50.0 min) | 1,234,567 | yarn_150.json |
| k8s | host | n/a | 1,234,567 | k8s_100.json |

## By country

| country | {titles} | status |
|---|---|---|---|---|---|---|---|
| US | 1,000 | 1,000 | 10 | 10 | 1,234.50 | 1,234.52 | differs |
| a\|b c | 1,000 | n/a | 10 | n/a | 7.00 | n/a | left_only |

## Verdict

- Local run: 4521.50 sec (≈ 75.4 min)
- Yarn run: 3000.00 sec (≈ 50.0 min)
- Faster: cluster
- Local time over cluster time: 1.51
- Percent of time saved: 33.7
- Keys that do not match: 2"""
COMPARISON_HEADERS = (
    "events local | events cluster | unique_users local | unique_users cluster | "
    "revenue local | revenue cluster"
)


def write_record(
    results_dir,
    file_name: str,
    wall_clock_sec: float | None,
    revenues: dict[str, float],
) -> None:
    country_rows = [
        {"country": country, "events": 1000, "unique_users": 10, "revenue": revenue}
        for country, revenue in revenues.items()
    ]
    metadata = {
        "mode": file_name.partition("_")[0],
        "master": "host",
        "total_rows": 1234567,
    }
    record = metadata | {"wall_clock_sec": wall_clock_sec, "by_country": country_rows}
    results_dir.mkdir(parents=True, exist_ok=True)
    (results_dir / file_name).write_text(json.dumps(record, indent=2))


@pytest.fixture
def results(tmp_path):
    results_dir = tmp_path / "results" / "team a+b"
    write_record(results_dir, "local_100.json", 1.0, {"DE": 1.0})
    write_record(results_dir, "local_200.json", 4521.5, {"a|b\nc": 7.0, "US": 1234.5})
    write_record(results_dir, "local_300.json.bak", 1.0, {})
    write_record(results_dir, "yarn_150.json", 3000, {"US": 1234.52})
    write_record(results_dir, "k8s_100.json", None, {})
    # Synthetic case: a record truncated mid-write.
    (results_dir / "cluster_900.json").write_text('{"mode": "cluster", "wall_clock')
    return results_dir


def test_page_shows_latest_runs_and_falls_back_to_yarn(spark, results, tmp_path):
    [page] = (
        ComparisonJob(spark, str(results.parent), f"{tmp_path}/report").run().collect()
    )
    expected = EXPECTED_PAGE.format(directory=results, titles=COMPARISON_HEADERS)
    assert page.markdown == expected
    [page_path] = tmp_path.glob("report/pages/runs-*-results-team-a-b-*.md")
    assert page_path.read_text(encoding="utf-8") == expected + "\n"


def test_rerun_overwrites_pages_and_unusual_names_do_not_collide(spark, tmp_path):
    def publish_pages(*dir_names):
        files = [
            {"results_dir": name, "file_name": "notes.txt", "body": ""}
            for name in dir_names
        ]
        archive_path = table_path(write_tables(tmp_path, run_files=files), "run_files")
        ComparisonJob(spark, archive_path, f"{tmp_path}/a report 100%").run()
        return [
            path.read_text(encoding="utf-8")
            for path in tmp_path.glob("a report*/pages/*.md")
        ]

    assert (
        len(
            publish_pages("../../up", "a/b", "a-b", "A-B", "", "é\n## x", "long/" * 200)
        )
        == 7
    )
    assert publish_pages("only") == [f"# Runs in only\n\n{NO_RECORDS_MESSAGE}\n"]


def test_null_key_renders_distinctly_from_string_keys(spark, tmp_path):
    for file_name in ("local_1.json", "cluster_1.json"):
        write_record(
            tmp_path / "results", file_name, 1.0, {None: 1.0, "*null*": 1.0, "n/a": 1.0}
        )
    [page] = (
        ComparisonJob(spark, f"{tmp_path}/results", f"{tmp_path}/report")
        .run()
        .collect()
    )
    keys = [
        line.split(" | ")[0]
        for line in page.markdown.splitlines()
        if "| match |" in line
    ]
    assert keys == ["| *null*", r"| \*null\*", "| n/a"]


def test_rerun_with_higher_tolerance_overwrites_report(spark, results, tmp_path):
    ComparisonJob(spark, str(results), f"{tmp_path}/report").write_comparison()
    ComparisonJob(
        spark, str(results), f"{tmp_path}/report", tolerance=0.05
    ).write_comparison()
    comparison_df = spark.read.parquet(f"{tmp_path}/report/comparison").select(
        "group_key", "status"
    )
    assert_rows_equal(comparison_df, [("US", "match"), ("a|b\nc", "left_only")])


@pytest.mark.parametrize("folder", ["absent", "notes"])
def test_report_is_empty_without_run_records(spark, tmp_path, folder):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "todo.txt").write_text("rerun on the cluster")
    assert (
        ComparisonJob(spark, f"{tmp_path}/{folder}", f"{tmp_path}/report")
        .run()
        .isEmpty()
    )
    for table in ("comparison", "timings", "verdicts"):
        assert spark.read.parquet(f"{tmp_path}/report/{table}").isEmpty()
    assert NO_RECORDS_MESSAGE in (tmp_path / "report" / SUMMARY_FILE).read_text()


def test_each_directory_has_page_with_row_per_mode_and_key(spark, awkward_dir):
    expected_sql = f"""
        SELECT results_dir, count(*)
        FROM (SELECT results_dir FROM ({run_files.RUN_TIMING_REPORT_SQL})
              UNION ALL SELECT results_dir FROM ({run_files.RUN_COMPARISON_REPORT_SQL}))
        GROUP BY ALL"""
    pages = run_files.run_report_markdown(spark, awkward_dir).collect()
    row_counts = [
        (results_dir, page.count("\n| ") - page.count("\n|---"))
        for results_dir, page in pages
    ]
    assert_rows_equal(
        row_counts, connect_duckdb(awkward_dir).sql(expected_sql).fetchall()
    )


def test_compare_rollups_handles_null_keys_null_revenues_and_unmatched_keys(spark):
    def make_rollup(revenues):
        rows = [(key, 1, 1, revenue) for key, revenue in revenues.items()]
        schema = "k string, events long, unique_users long, revenue double"
        return spark.createDataFrame(rows, schema)

    left_df = make_rollup({None: 1.0, "a": 1.0, "b": 1.0, "c": None, "d": 5.0})
    right_df = make_rollup({None: 1.009, "a": 1.02, "c": None, "d": None, "e": 5.0})
    comparison_df = compare_rollups(left_df, right_df, ["k"])
    assert dict(comparison_df.select("k", "status").collect()) == {
        None: "match",
        "a": "differs",
        "b": "left_only",
        "c": "match",
        "d": "differs",
        "e": "right_only",
    }
    assert_rows_equal(verdict(comparison_df), [(2, 2, 1, 1, 6, 4, False)])


def test_setups_match_on_sums_exceeding_double_precision(spark, tmp_path):
    def load_high_price_events(spark, path):
        events_df = generate_synthetic_events(spark, 200_000)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return events_df.withColumn(
            "price", events_df.price * 1e8 + events_df.price
        ).repartition(num_partitions)

    setups = {
        mode: {"spark.sql.shuffle.partitions": num_partitions}
        for mode, num_partitions in [("local", 2), ("yarn", 7)]
    }
    comparison_df = compare_setups(
        spark, "events", setups, str(tmp_path), load_high_price_events
    )
    assert_rows_equal(comparison_df.groupBy("status").count(), [("match", 15)])
    [verdict_row] = spark.read.parquet(f"{tmp_path}/report/verdicts").collect()
    assert (
        verdict_row.all_match
        and verdict_row.ratio == verdict_row.local_sec / verdict_row.cluster_sec
    )
    assert len(list(tmp_path.glob("output/*/by_*/_SUCCESS"))) == 4
