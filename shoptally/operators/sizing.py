"""Helpers that scale task count with row count to keep per-task memory bounded.

Spark sizes tasks by compressed bytes, but a narrow row takes tens of times more space in a hash
table or a sort. Stages that hold nearly all their rows in memory are therefore sized by row count.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.session import using_settings

TASK_ROWS_SETTING = "spark.shoptally.taskRows"
DEFAULT_TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


def scoped_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scans and shuffles using ``compute_task_count``.

    Session settings are left unchanged if ``df`` fits in one task per core.
    """
    spark = df.sparkSession
    num_tasks = compute_task_count(spark, df.count())
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return using_settings(
        spark, settings if num_tasks > spark.sparkContext.defaultParallelism else {}
    )


def repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if any partition exceeds twice the target rows per task.

    A scan cannot split files below row group granularity, regardless of the task count.
    """
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    if max_rows is None or max_rows <= 2 * get_rows_per_task(df.sparkSession):
        return df
    return df.repartition(
        compute_task_count(df.sparkSession, total_rows), F.xxhash64(*df.columns)
    )
