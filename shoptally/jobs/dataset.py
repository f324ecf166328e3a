"""Dataset job: write a synthetic event log as CSV, by row count or by target size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.event_csv import CSV_OPTIONS, export_events
from shoptally.sources.storage import Folder
from shoptally.sources.synthetic import (
    DOCUMENTED_VALUES,
    MAX_PARTITION_ROWS,
    generate_synthetic_events,
)
from shoptally.sources.tables import AllowedValues

GIB = 1024**3
DEFAULT_TARGET_GIB = 50.0

_SAMPLE_ROWS = 10_000
_HEADROOM = 1.01


def write_events(
    spark: SparkSession,
    output_path: str,
    num_rows: int,
    allowed_values: AllowedValues = DOCUMENTED_VALUES,
    seed: int = 0,
) -> int:
    """Overwrite a directory with events 1 to ``num_rows`` as CSV and return the bytes written."""
    export_events(
        generate_synthetic_events(spark, num_rows, allowed_values, seed),
        output_path,
        MAX_PARTITION_ROWS,
    )
    return Folder(spark, output_path).size()


def write_events_to_size(
    spark: SparkSession,
    output_path: str,
    target_gib: float = DEFAULT_TARGET_GIB,
    allowed_values: AllowedValues = DOCUMENTED_VALUES,
    seed: int = 0,
) -> int:
    """Overwrite a directory with just over ``target_gib`` of CSV and return the bytes written.

    Parallel writers cannot monitor the total output size, so the row count is estimated up front
    with 1% headroom. Only a target of a few rows can still be missed, in which case the write is
    retried with more rows.
    """
    target_bytes = math.ceil(target_gib * GIB)
    line_bytes = _mean_line_bytes(
        generate_synthetic_events(spark, _SAMPLE_ROWS, allowed_values, seed)
    )
    num_rows = estimate_row_count(target_bytes * _HEADROOM, line_bytes)
    while (
        bytes_written := write_events(
            spark, output_path, num_rows, allowed_values, seed
        )
    ) < target_bytes:
        num_rows += math.ceil((target_bytes - bytes_written) / line_bytes)
    return bytes_written


def _mean_line_bytes(events_df: DataFrame) -> float:
    """Return the mean CSV line size in bytes, including the newline but excluding the id."""
    line = F.to_csv(F.struct(*EVENT_COLUMNS), CSV_OPTIONS)
    id_digits = F.length(F.col("id").cast("string"))
    return events_df.agg(F.avg(F.octet_length(line) + 1 - id_digits)).first()[0]


def estimate_row_count(size_bytes: float, line_bytes: float) -> int:
    """Estimate the rows needed to fill ``size_bytes``, at ``line_bytes`` plus id digits per row."""
    id_digits = 1
    while size_bytes > (
        block_bytes := 9 * 10 ** (id_digits - 1) * (line_bytes + id_digits)
    ):
        size_bytes -= block_bytes
        id_digits += 1
    return (
        10 ** (id_digits - 1)
        - 1
        + max(1, math.ceil(size_bytes / (line_bytes + id_digits)))
    )
