"""Helpers for running vectorized code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import sizes_to_offsets, run_start_mask

SLICE_BYTES = 2 * 2**20
_MAX_BUFFER_BYTES = 32 * 2**20

ENTRY_SCHEMA = "slot int, amount double"


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes``. Texts are never split, so a slice may overrun."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(run_start_mask(starts // target_bytes)).tolist()
    for bounds in pairwise([*split_points, len(texts)]):
        yield slice(*bounds)
    # Arrow's pool retains freed memory; release it for NumPy and the worker's later tasks.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the size of its ``text`` column, using ``text_slices``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column, map_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``map_fn`` to a text column as an Arrow UDF, one slice at a time."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(compute, return_type)(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_sparse_entries(dense: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero entries of a dense vector as ``ENTRY_SCHEMA`` rows."""
    slots = np.flatnonzero(dense)
    return pa.record_batch(
        {"slot": slots.astype(np.int32), "amount": dense[slots].astype(float)}
    )


def sum_entries(entries: DataFrame, size: int, dtype: type = np.float32) -> np.ndarray:
    """Sum ``ENTRY_SCHEMA`` rows by slot in Spark and collect a dense vector of length ``size``."""
    sums = entries.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    dense = np.zeros(size, dtype)
    dense[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return dense


def build_count_table(
    df: DataFrame,
    increments_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray | float]]
    ],
    size: int,
) -> np.ndarray:
    """Build a fixed-size count table over ``df``. ``increments_fn`` yields ``(slots, amounts)``."""

    def count_partition(batches):
        counts = np.zeros(size)
        for slots, amounts in increments_fn(batches):
            np.add.at(counts, slots, amounts)
        yield to_sparse_entries(counts)

    return sum_entries(df.mapInArrow(count_partition, ENTRY_SCHEMA), size)


def fit_and_average_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    fit_fn: Callable[[pa.Table], np.ndarray],
    num_params: int,
) -> np.ndarray:
    """Hash-partition by a unique key, fit ``num_params`` parameters per shard, and average them.

    Each shard runs in its own task and is sorted, so input partitioning does not affect the result.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table(to_sparse_entries(fit_fn(shard.sort_by(key)) / num_shards))

    sharded_df = df.withColumn(
        "shard", F.pmod(F.hash(key), num_shards)
    ).repartitionById(num_shards, "shard")
    return sum_entries(
        sharded_df.groupBy("shard").applyInArrow(fit_shard, ENTRY_SCHEMA), num_params
    )


def count_values(
    df: DataFrame,
    values_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Array]],
    value_type: str,
) -> DataFrame:
    """Return each distinct ``value`` that ``values_fn`` yields over ``df``, with its ``count``.

    Each task pre-aggregates its values and flushes the partial counts whenever its buffer fills.
    """

    def merge_counts(buffer):
        grouped = pa.Table.from_batches(buffer).group_by("values", use_threads=False)
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["value", "count"])
            .to_batches()
        )

    def count_partition(batches):
        buffer = []
        for array in values_fn(batches):
            buffer.append(pa.RecordBatch.from_struct_array(array.value_counts()))
            if sum(batch.nbytes for batch in buffer) > _MAX_BUFFER_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = df.mapInArrow(count_partition, f"value {value_type}, count long")
    return partial_counts.groupBy("value").agg(F.sum("count").alias("count"))
