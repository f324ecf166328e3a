"""Comparison job: read run records and write a report comparing local and cluster runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.jobs.rollup_job import EventReader, RollupJob
from shoptally.operators import run_reports
from shoptally.operators.markdown import (
    NO_RECORDS_MESSAGE,
    render_markdown_pages,
    render_empty_page,
    page_file_name,
)
from shoptally.operators.reconcile import REVENUE_TOLERANCE
from shoptally.schemas import ROLLUP_LISTS
from shoptally.session import using_settings
from shoptally.sources.event_csv import read_event_csv
from shoptally.sources.pages import write_named_files
from shoptally.sources.run_records import read_run_files, get_valid_run_records
from shoptally.sources.storage import Folder, materialize, store

PAGES_FOLDER = "pages"
SUMMARY_FILE = "spark_results_table.md"

_TIMING_FIELDS = ("master", "wall_clock_sec", "total_rows")


class ComparisonJob:
    """Reads the run files under ``results_path`` and overwrites the tables in ``report_dir``.

    Each method returns the data it wrote. If there are no records, the tables are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        results_path: str,
        report_dir: str,
        tolerance: float = REVENUE_TOLERANCE,
    ) -> None:
        self._spark = spark
        self._files = read_run_files(spark, results_path)
        self._top_dir = Folder(spark, results_path).address().removeprefix("file:")
        self._report_dir = report_dir
        self._tolerance = tolerance
        self._latest: DataFrame | None = None

    def write_comparison(self) -> DataFrame:
        """Write ``comparison``: latest local and cluster rollups side by side, sorted by key."""
        comparison_df = run_reports.compare_latest_runs(
            self._records(*ROLLUP_LISTS), self._tolerance
        )
        sorted_df = comparison_df.orderBy("results_dir", "dimension", "group_key")
        return store(sorted_df, f"{self._report_dir}/comparison")

    def write_timings(self) -> DataFrame:
        """Write ``timings``: the latest run of each mode."""
        timings_df = run_reports.get_latest_timings(self._records(*_TIMING_FIELDS))
        return store(timings_df, f"{self._report_dir}/timings")

    def write_verdicts(self) -> DataFrame:
        """Write ``verdicts``: which run was faster, by how much, and whether the results match."""
        records_df = self._records("wall_clock_sec", *ROLLUP_LISTS)
        verdicts_df = run_reports.compare_run_speeds(records_df, self._tolerance)
        return store(verdicts_df, f"{self._report_dir}/verdicts")

    def run(self) -> DataFrame:
        """Write all three tables and a Markdown page per directory, parsing the files only once.

        Pages are written to ``pages`` and named by ``page_file_name``; a directory without records
        gets a placeholder. The page for ``results_path`` itself is also written to
        ``spark_results_table.md``. Returns each ``results_dir`` with its ``markdown``.
        """
        records_df = get_valid_run_records(
            self._files, [*_TIMING_FIELDS, *ROLLUP_LISTS]
        )
        self._latest = materialize(run_reports.get_latest_per_mode(records_df))
        tables = self.write_timings(), self.write_comparison(), self.write_verdicts()
        directories_df = self._files.select("results_dir").distinct()
        pages_df = directories_df.join(
            render_markdown_pages(*tables), "results_dir", "left"
        )
        pages_df = materialize(
            pages_df.withColumn("markdown", F.coalesce("markdown", render_empty_page()))
        )
        files_df = pages_df.withColumns(
            {"name": page_file_name(), "text": F.concat("markdown", F.lit("\n"))}
        )
        write_named_files(files_df, f"{self._report_dir}/{PAGES_FOLDER}")

        root_page = files_df.where(F.col("results_dir") == self._top_dir).first()
        summary = (
            root_page.text
            if root_page
            else f"# Runs in {self._top_dir}\n\n{NO_RECORDS_MESSAGE}\n"
        )
        Folder(self._spark, self._report_dir).write_text(SUMMARY_FILE, [summary])
        return pages_df

    def _records(self, *fields: str) -> DataFrame:
        return (
            get_valid_run_records(self._files, fields)
            if self._latest is None
            else self._latest
        )


def compare_setups(
    spark: SparkSession,
    input_path: str,
    settings_by_mode: Mapping[str, Mapping[str, object]],
    work_dir: str,
    reader: EventReader = read_event_csv,
) -> DataFrame:
    """Run the rollup job once per configuration, then compare the run records.

    ``settings_by_mode`` maps a mode label to the session settings for its run; each run rereads the
    input. Writes ``output/<mode>``, ``results`` and ``report`` under ``work_dir``. Returns the
    stored comparison.
    """
    for mode, settings in settings_by_mode.items():
        run_rollup = RollupJob(
            spark, f"{work_dir}/output/{mode}", f"{work_dir}/results", mode
        ).run
        with using_settings(spark, settings):
            run_rollup(input_path, reader)
    job = ComparisonJob(spark, f"{work_dir}/results", f"{work_dir}/report")
    job.write_verdicts()
    return job.write_comparison()
