"""Main job: aggregate events by country and by category, write both rollups, and record the run."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.runs import mode_of
from shoptally.operators.rollup import (
    DIMENSION_KEYS,
    PREVIEW_ROWS,
    compute_dimension_rollups,
    select_dimension,
)
from shoptally.schemas import DIMENSIONS
from shoptally.session import get_effective_settings
from shoptally.sources.event_csv import read_event_csv
from shoptally.sources.run_records import append_run_record
from shoptally.sources.storage import materialize, read_parquet, overwrite_table

log = logging.getLogger(__name__)

EventReader = Callable[[SparkSession, str], DataFrame]

_STORED_MEASURES = (
    "events bigint, unique_users bigint, revenue double, avg_price double"
)


@dataclass(frozen=True)
class RollupRun:
    """Summary of a completed run."""

    record_path: str
    total_rows: int
    wall_clock_sec: float
    settings: dict[str, str]
    previews: dict[str, list[Row]]


@dataclass(frozen=True)
class RollupJob:
    """Overwrites ``by_country`` and ``by_category`` in ``output_dir`` and records each run.

    ``mode`` and ``master`` override the run record labels derived from the session. ``show``
    receives the session settings before any input is read, so a misconfigured launch shows early.
    """

    spark: SparkSession
    output_dir: str
    results_dir: str
    mode: str | None = None
    master: str | None = None
    show: Callable[[str], None] = log.info

    def run(self, input_path: str, reader: EventReader = read_event_csv) -> RollupRun:
        """Roll up the events at ``input_path``, by default a CSV file or directory of CSV files.

        The input is scanned once. The row count, both outputs, the run record and the previews all
        derive from one materialized result. The record is written last, so it exists only for
        completed runs. To recover from an interrupted run, rerun the job.
        """
        settings = get_effective_settings(self.spark).items()
        self.show(
            "\n".join(["settings", *(f"  {name}={value}" for name, value in settings)])
        )
        start_time = time.perf_counter()
        rollups = materialize_sorted_rollups(
            compute_dimension_rollups(reader(self.spark, input_path))
        )
        for dimension in DIMENSIONS:
            self.store(rollups, dimension)
        elapsed_sec = time.perf_counter() - start_time
        return record_run(
            rollups, input_path, self.results_dir, elapsed_sec, self.master, self.mode
        )

    def store(self, rollups: DataFrame, dimension: str) -> None:
        """Overwrite the Parquet output for one dimension."""
        write_rollup(rollups, dimension, self.output_dir)

    def read(self) -> DataFrame:
        """Read both stored rollups as one DataFrame."""
        return read_rollups(self.spark, self.output_dir)


def materialize_sorted_rollups(rollups: DataFrame) -> DataFrame:
    """Materialize both rollups sorted by key. Downstream filters and writes preserve the order."""
    return materialize(rollups.orderBy(*DIMENSION_KEYS))


def write_rollup(rollups: DataFrame, dimension: str, output_dir: str) -> None:
    """Overwrite the Parquet directory ``by_<dimension>`` with that dimension's rows."""
    overwrite_table(
        select_dimension(rollups, dimension), f"{output_dir}/by_{dimension}"
    )


def read_rollups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union both rollups in ``output_dir``, keyed by dimension and group_key."""
    country_df, category_df = (
        read_parquet(
            spark, f"{output_dir}/by_{name}", f"{name} string, {_STORED_MEASURES}"
        )
        .withColumnRenamed(name, "group_key")
        .selectExpr(f"'{name}' AS dimension", "*")
        for name in DIMENSIONS
    )
    return country_df.unionByName(category_df)


def record_run(
    rollups: DataFrame,
    input_path: str,
    results_dir: str,
    elapsed_sec: float,
    master: str | None = None,
    mode: str | None = None,
) -> RollupRun:
    """Append a run record and build previews from the output of ``materialize_sorted_rollups``.

    Every input row belongs to a country group (including null), so their event counts sum to the
    input row count.
    """
    spark = rollups.sparkSession
    master = master or spark.sparkContext.master
    tables = {f"by_{name}": select_dimension(rollups, name) for name in DIMENSIONS}
    total_rows = tables["by_country"].agg(F.sum("events")).first()[0] or 0
    elapsed_sec = round(elapsed_sec, 2)
    settings = get_effective_settings(spark)
    run_metadata = {
        "mode": mode or mode_of(master),
        "master": master,
        "input": str(input_path),
        "wall_clock_sec": elapsed_sec,
        "total_rows": total_rows,
        "effective_config": settings,
    }
    previews, rows_by_table = {}, {}
    for name, table in tables.items():
        rows = table.toLocalIterator()
        previews[name] = list(islice(rows, PREVIEW_ROWS))
        rows_by_table[name] = map(Row.asDict, chain(previews[name], rows))
    path = append_run_record(spark, results_dir, run_metadata, rows_by_table)
    log.info("recorded %s; first rows: %s", path, previews)
    return RollupRun(path, total_rows, elapsed_sec, settings, previews)
