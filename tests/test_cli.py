"""End-to-end tests that chain the CLI commands as a user would."""

from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from shoptally import cli
from shoptally.jobs.rollup_job import read_rollups
from shoptally.session import build_session, using_settings
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""

    def run_command(command_line: str) -> str:
        with using_settings(spark, {"spark.sql.shuffle.partitions": 8}):
            cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


def test_generate_rollup_compare_and_watch_end_to_end(spark, run, tmp_path):
    assert "bytes" in run(f"generate --output {tmp_path}/data --rows 20000")
    path_args = f"--input {tmp_path}/data --output {tmp_path}/results --results {tmp_path}/results"
    stdout = run(f"rollup {path_args} --cores 6 --check-header")
    assert "20,000 rows" in stdout and "spark.sql.shuffle.partitions=12" in stdout
    assert stdout.count("events=") == 15
    run(f"rollup {path_args} --mode cluster")

    report = run(f"compare --results {tmp_path}/results --report {tmp_path}/report")
    assert report.count("| match |") == 15 and "Keys that do not match: 0" in report

    run(f"watch --input {tmp_path}/data --output {tmp_path}/live")
    assert_rows_equal(
        *(read_rollups(spark, f"{tmp_path}/{folder}") for folder in ("live", "results"))
    )


def test_commands_derive_default_paths_from_workspace(run, tmp_path):
    for command in ("generate --rows 2000", "rollup", "rollup --mode yarn", "compare"):
        run(f"{command} --workspace {tmp_path}")
    summary = (tmp_path / "report" / "spark_results_table.md").read_text(
        encoding="utf-8"
    )
    assert summary.count("| match |") == 15 and "- Yarn run: " in summary
    digest = sha256(f"{tmp_path}/results".encode()).hexdigest()[:32]
    [page_path] = tmp_path.glob(f"report/pages/runs-*-results-{digest}.md")
    assert page_path.read_text(encoding="utf-8") == summary


def test_prints_settings_even_if_input_is_missing(run, tmp_path, capsys):
    with pytest.raises(AnalysisException, match="big_dataset.csv"):
        run(f"rollup --workspace {tmp_path}")
    assert capsys.readouterr().out.count("\n  spark.") == 11


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "sampled_rollup\n    The country rollup estimated" in capsys.readouterr().out


def test_session_uses_at_least_eight_shuffle_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        assert (
            build_session("test", cores=2).conf.get("spark.sql.shuffle.partitions")
            == "8"
        )
