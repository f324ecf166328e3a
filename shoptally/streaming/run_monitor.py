"""Streaming reconciliation of the latest local and cluster runs in each results directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators.reconcile import summarize_run_comparison
from shoptally.operators.run_reports import (
    LEDGER_ORDER,
    has_both_sides,
    get_latest_run_pairs,
)
from shoptally.schemas import ROLLUP_LISTS
from shoptally.sources.storage import materialize
from shoptally.sources.versioned import VersionedTable
from shoptally.streaming.job import StreamJob


class RunMonitorJob(StreamJob):
    """Maintain a comparison result for each directory with a local and a cluster or YARN run."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._verdicts = VersionedTable(
            spark,
            f"{path}/verdicts",
            "results_dir string, local_run_id bigint, cluster_run_id bigint, "
            "compared_keys bigint, mismatches bigint, all_match boolean",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep only the latest local run and the latest cluster run per directory in state.

        A late-arriving older run never replaces a newer one, and a directory's state does not grow
        with its history.
        """
        return get_latest_run_pairs(stream_df, LEDGER_ORDER, ["run_id", *ROLLUP_LISTS])

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the comparison result for each directory affected by a batch of ledger rows."""
        pairs_df = batch_df.where(has_both_sides()).selectExpr(
            "*", "left.run_id AS local_run_id", "right.run_id AS cluster_run_id"
        )
        comparisons_df = materialize(summarize_run_comparison(pairs_df))
        self._verdicts.replace(comparisons_df.select("results_dir"), comparisons_df)

    def read(self) -> DataFrame:
        """Read the current comparison results."""
        return self._verdicts.read()
