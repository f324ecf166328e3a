"""Data skew handling for hot keys, such as the shared guest account.

Aggregations tolerate hot keys through map-side partial aggregation. Windows and joins do not, so
hot-key rows take a separate path that distributes them across tasks, while all other rows keep the
cheapest plan. Both paths give the same result, so hot key detection affects only performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shoptally.sources.storage import materialize

HOT_KEY_ROWS_SETTING = "spark.shoptally.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.shoptally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 100

# Estimated row size in a broadcast hash table, excluding string and numeric array contents.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


class HotKeys:
    """The keys of a table that have too many rows for one task.

    Row counts per key are estimated from a small sample, unless ``counted_in`` names a column of
    precomputed counts. Only the ``MAX_HOT_KEYS`` largest keys are tracked, so a key excluded by
    this cap holds at most 1/10,000 of the rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ) -> None:
        threshold = get_hot_key_threshold(rows.sparkSession)
        fraction = 1.0 if counted_in else min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        # Cast so the predicate also matches in tables whose key types have a different width.
        typed_keys = (f"try_cast({key} AS {dict(rows.dtypes)[key]})" for key in keys)
        key_hash = f"xxhash64({', '.join(typed_keys)})"
        sampled = rows.sample(fraction, seed=0).groupBy(F.expr(key_hash).alias("key"))
        key_counts = sampled.agg(F.sum(counted_in or F.lit(1)).alias("count"))
        hot_keys = key_counts.where(F.col("count") >= threshold * fraction).orderBy(
            F.desc("count")
        )
        hot_hashes = [f"{row.key}L" for row in hot_keys.take(MAX_HOT_KEYS)]
        self.count = len(hot_hashes)
        self.is_busy = F.expr(
            f"{key_hash} IN ({', '.join(hot_hashes)})" if hot_hashes else "false"
        )

    def route(self, rows: DataFrame, ordinary: Transform, busy: Transform) -> DataFrame:
        """Apply ``busy`` to hot-key rows and ``ordinary`` to the rest, then union the results."""
        if not self.count:
            return ordinary(rows)
        return ordinary(rows.where(~self.is_busy)).unionByName(
            busy(rows.where(self.is_busy))
        )


class LookupTable:
    """A flat lookup table with one or a few rows per key, for joins with large, skewed tables.

    The table is materialized once and its size is estimated. A small table is broadcast to avoid
    shuffling the large side. Otherwise only its hot-key rows are broadcast, and the evenly
    distributed remainder uses a shuffle join.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self._keys = list(join_keys)
        size_bytes, self._least, self._greatest = self.table.agg(
            F.sum(_estimate_row_bytes(table)), F.min(join_keys[0]), F.max(join_keys[0])
        ).first()
        limit = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_empty = size_bytes is None
        self._size, self._limit = size_bytes, int(limit)
        self.is_broadcast = self.fits_broadcast(1)

    def fits_broadcast(self, num_copies: int) -> bool:
        """Return whether ``num_copies`` tables of this size together fit the broadcast limit."""
        return self.is_empty or num_copies * self._size <= self._limit

    def join(
        self, rows: DataFrame, how: str = "inner", busy: HotKeys | None = None
    ) -> DataFrame:
        """Join ``rows`` (left side) to this table with an inner, left, left_semi or left_anti join.

        Pass the hot keys of ``rows`` as ``busy``, if already known, to skip sampling.
        """
        if how == "left_semi":
            rows = self._within_key_range(rows)
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), self._keys, how)
        hot_keys = busy or HotKeys(rows, self._keys)
        hot_key_lookup = F.broadcast(self.table.where(hot_keys.is_busy))
        return hot_keys.route(
            rows,
            ordinary=lambda df: df.join(self.table, self._keys, how),
            busy=lambda df: df.join(hot_key_lookup, self._keys, how),
        )

    def _within_key_range(self, rows: DataFrame) -> DataFrame:
        """Filter to the table's integer key range so predicate pushdown can skip row groups."""
        leading_key = self._keys[0]
        if not isinstance(self.table.schema[leading_key].dataType, IntegralType):
            return rows
        return rows.where(F.col(leading_key).between(self._least, self._greatest))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    sizes = [F.octet_length(name) for name, dtype in rows.dtypes if dtype == "string"]
    array_cols = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    sizes += [_BYTES_PER_FIELD * F.array_size(name) for name in array_cols]
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns))
    return sum((F.coalesce(size, F.lit(0)) for size in sizes), fixed_bytes)


def range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into balanced, sorted range partitions, adding the partition id as ``range_no``.

    Spark resamples range boundaries on every execution, so a checkpoint keeps them stable.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(partitioned.withColumn("range_no", F.spark_partition_id()))


@dataclass(frozen=True)
class LookbackWindow:
    """Window ``columns`` that depend on at most ``depth`` preceding rows within each key."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    depth: int
    columns: Callable[[WindowSpec], dict[str, Column]]

    def by_key(self, rows: DataFrame) -> DataFrame:
        """Add the columns using one window partition per key."""
        return rows.withColumns(
            self.columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )

    def by_range(self, rows: DataFrame) -> DataFrame:
        """Add the columns without shuffling a whole key to one task. The order must have no ties.

        Rows whose lookback fits within their range partition are computed there. The first
        ``depth`` rows of each range are computed in a second window over only the first and last
        ``depth`` rows of every range.
        """
        range_window = Window.partitionBy(*self.keys, "range_no").orderBy(*self.order)
        partitioned = range_partition(rows, [*self.keys, *self.order]).withColumns(
            {
                "opens": F.row_number().over(range_window) <= self.depth,
                "closes": F.lead("range_no", self.depth).over(range_window).isNull(),
            }
        )
        interior_rows = partitioned.withColumns(self.columns(range_window)).where(
            "NOT opens"
        )
        boundary_rows = self.by_key(partitioned.where("opens OR closes")).where("opens")
        return interior_rows.unionByName(boundary_rows).drop(
            "range_no", "opens", "closes"
        )


@dataclass(frozen=True)
class CumulativeWindow:
    """Named running ``sums`` and ``maxima`` per key. The sort order must have no ties.

    Keys and summed values must not be null.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    sums: Mapping[str, Column] = field(default_factory=dict)
    maxima: Mapping[str, Column] = field(default_factory=dict)

    def by_key(self, rows: DataFrame) -> DataFrame:
        """Add the columns using one window partition per key."""
        return self._accumulate(rows, self.keys)

    def by_range(self, rows: DataFrame) -> DataFrame:
        """Add the columns without shuffling a whole key to one task.

        Running aggregates are computed per range partition, then combined with the totals of the
        preceding ranges.
        """
        range_keys = [*self.keys, "range_no"]
        partitioned = range_partition(rows, [*self.keys, *self.order])
        totals = partitioned.groupBy(*range_keys).agg(
            *(agg.alias(name) for name, agg in self._totals().items())
        )
        prior_ranges = Window.partitionBy(*self.keys).orderBy("range_no")
        prior_ranges = prior_ranges.rowsBetween(Window.unboundedPreceding, -1)
        carryover = totals.select(
            *range_keys,
            *(
                F.sum(name).over(prior_ranges).alias(f"carried_{name}")
                for name in self.sums
            ),
            *(
                F.max(name).over(prior_ranges).alias(f"carried_{name}")
                for name in self.maxima
            ),
        )
        joined = LookupTable(carryover, range_keys).join(
            self._accumulate(partitioned, range_keys)
        )
        return joined.selectExpr(
            *rows.columns,
            *(f"{name} + coalesce(carried_{name}, 0) AS {name}" for name in self.sums),
            *(f"greatest({name}, carried_{name}) AS {name}" for name in self.maxima),
        )

    def _totals(self) -> dict[str, Column]:
        sums = {name: F.sum(value) for name, value in self.sums.items()}
        return sums | {name: F.max(value) for name, value in self.maxima.items()}

    def _accumulate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        aggregates = self._totals()
        return rows.withColumns(
            {name: aggregates[name].over(window) for name in aggregates}
        )
