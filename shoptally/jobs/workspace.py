"""Default paths for benchmark files, so that each command finds the previous command's output."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoptally.jobs import dataset
from shoptally.jobs.comparison import ComparisonJob
from shoptally.jobs.rollup_job import RollupJob
from shoptally.operators.reconcile import REVENUE_TOLERANCE
from shoptally.sources.synthetic import DOCUMENTED_VALUES
from shoptally.sources.tables import AllowedValues

# Paths relative to the workspace root.
DATASET = "data/big_dataset.csv"
RESULTS = "results"
REPORT = "report"


@dataclass(frozen=True)
class Workspace:
    """Provides the generate, rollup and comparison steps with default paths under ``root``."""

    spark: SparkSession
    root: str

    def locate(self, default_path: str, override_path: str | None = None) -> str:
        """Return ``override_path`` if set, otherwise ``default_path`` under the workspace root."""
        return override_path or f"{self.root}/{default_path}"

    def generate(
        self,
        num_rows: int | None = None,
        target_gib: float = dataset.DEFAULT_TARGET_GIB,
        allowed: AllowedValues = DOCUMENTED_VALUES,
        seed: int = 0,
        output: str | None = None,
    ) -> int:
        """Write a dataset sized by ``num_rows``, or else ``target_gib``. Return its byte size."""
        path = self.locate(DATASET, output)
        if num_rows is None:
            return dataset.write_events_to_size(
                self.spark, path, target_gib, allowed, seed
            )
        return dataset.write_events(self.spark, path, num_rows, allowed, seed)

    def rollup_job(
        self,
        output: str | None = None,
        results_dir: str | None = None,
        **options: object,
    ) -> RollupJob:
        """Create the rollup job. By default, rollups and run records share a directory."""
        paths = self.locate(RESULTS, output), self.locate(RESULTS, results_dir)
        return RollupJob(self.spark, *paths, **options)

    def comparison_job(
        self,
        results_dir: str | None = None,
        report_dir: str | None = None,
        tolerance: float = REVENUE_TOLERANCE,
    ) -> ComparisonJob:
        """Create the job that builds the comparison report from the run records."""
        paths = self.locate(RESULTS, results_dir), self.locate(REPORT, report_dir)
        return ComparisonJob(self.spark, *paths, tolerance)
