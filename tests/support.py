"""Test helpers for building small inputs and comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.sources.storage import Folder
from shoptally.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2024, 6, 1, 12)


def event_time_at(seconds: int = 0, start: datetime = NOON) -> str:
    """Return the ISO timestamp ``seconds`` after ``start``."""
    return (start + timedelta(seconds=seconds)).isoformat()


def make_event(**overrides) -> dict:
    """Build a valid event with optional field overrides."""
    defaults = {
        "id": 1,
        "user_id": 7,
        "event_type": "view",
        "product_id": 5,
        "category": "books",
    }
    return (
        defaults
        | {"price": 1.5, "country": "DE", "event_time": event_time_at()}
        | overrides
    )


def make_delivery(
    arrival_id: int, batch_no: int = 1, received_at: datetime = NOON, **overrides
) -> dict:
    """Build an event with ``make_event`` and add delivery metadata."""
    metadata = {
        "arrival_id": arrival_id,
        "batch_no": batch_no,
        "received_at": received_at,
    }
    return metadata | make_event(**overrides)


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "event_log"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table``."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(data_dir, **tables: Iterable[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""

    def sort_rows(rows):
        rows = (
            collect_tuples(rows)
            if isinstance(rows, DataFrame)
            else [tuple(row) for row in rows]
        )
        float_indices = {
            i for row in rows for i, value in enumerate(row) if isinstance(value, float)
        }

        def sort_key(row):
            column_order = sorted(range(len(row)), key=float_indices.__contains__)
            return [() if row[i] is None else (row[i],) for i in column_order]

        return sorted(rows, key=sort_key)

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names and rows match those of ``sql`` run in DuckDB on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@contextmanager
def stop_publishing() -> Iterator[None]:
    """Inject a failure between writing and publishing data, and expect the block to raise it."""
    with patch.object(Folder, "publish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its tasks read from files and checkpoints."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its tasks write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the max shuffle rows read or written by a sort or aggregate task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _run_and_get_stages(spark, action):
        if stage.peakExecutionMemory():
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for task_index in range(tasks.size()):
                metrics = tasks.apply(task_index).taskMetrics().get()
                read_metrics = metrics.shuffleReadMetrics()
                write_metrics = metrics.shuffleWriteMetrics()
                max_rows = max(
                    max_rows, read_metrics.recordsRead(), write_metrics.recordsWritten()
                )
    return max_rows


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages immediately; they ran no tasks, so ignore them.
    return list(
        map(
            context.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )


def statement_of(plan: Callable) -> str | None:
    """Return the ``<PLAN_NAME>_SQL`` constant from the plan's module, or None if undefined."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
