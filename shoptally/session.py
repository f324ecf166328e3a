"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shoptally.functions.runs import MIN_PARTITIONS, PARTITIONS_PER_CORE
from shoptally.schemas import PARALLELISM_SETTING, RECORDED_SETTINGS, UNSET


def build_session(
    name: str, master: str | None = None, cores: int | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution (AQE) on and the Spark UI off.

    ``cores`` sets the shuffle partition count recommended for a single machine. Omit it on a large
    cluster, where the submitted partition count and AQE coalescing size shuffles by data volume.
    """
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.ui.enabled": "false",
        }
    )
    if master is not None:
        builder = builder.master(master)
    if cores is not None:
        shuffle_partitions = max(PARTITIONS_PER_CORE * cores, MIN_PARTITIONS)
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    return builder.getOrCreate()


def get_effective_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings to store in a run record, including any changes made since startup."""
    current = {name: spark.conf.get(name, None) or UNSET for name in RECORDED_SETTINGS}
    return current | {PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)}


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
