"""Mergeable partial aggregates used by every exact rollup.

``summarize`` aggregates events to one row per key and bitset word of 64 user ids. This distributes
even a hot key across all tasks and reduces a high-volume user to one row before the shuffle.
``finalize_summary`` then aggregates across words. Summaries can be stored and merged losslessly,
which the incremental and streaming rollups rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.bitsets import collect_bits, count_set_bits, word_index

_ADDITIVE_COLUMNS = ("events", "priced", *money.PRICE_COMPONENTS)
_ADDITIVE_SCHEMA = (
    "events bigint, priced bigint, bulk double, cents bigint, dust double"
)

SUMMARY_SCHEMA = f"user_word bigint, user_bits bigint, {_ADDITIVE_SCHEMA}"
TOTALS_SCHEMA = f"unique_users bigint, {_ADDITIVE_SCHEMA}"


def summarize(
    events: DataFrame, keys: Sequence[str], counters: Sequence[str] = ()
) -> DataFrame:
    """Build a mergeable summary of events per key. ``counters`` lists extra columns to sum."""
    return events.groupBy(*keys, word_index("user_id").alias("user_word")).agg(
        collect_bits("user_id").alias("user_bits"),
        F.expr("count(*) AS events"),
        F.expr("count(price) AS priced"),
        *money.sum_price_components(),
        *sums(counters),
    )


def sums(columns: Sequence[str] = _ADDITIVE_COLUMNS) -> list[Column]:
    """Return sums aliased to their column names, defaulting to the additive summary columns."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def merge(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries, grouping by their original keys or a subset of them."""
    return summaries.groupBy(*keys, "user_word").agg(*summary_merge_aggregates())


def summary_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge summary rows for the same bitset word."""
    return [F.expr("bit_or(user_bits) AS user_bits"), *sums()]


def finalize_summary(
    summary: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str] = (),
    in_cents: bool = False,
) -> DataFrame:
    """Compute the final rollup from a summary; ``in_cents`` returns revenue as an exact decimal."""
    totals = summary.groupBy(*keys).agg(
        count_set_bits("user_bits").alias("unique_users"), *sums(), *sums(counters)
    )
    return totals.select(*keys, *_measure_columns(in_cents), *counters)


def finalize_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the final rollup from one ``TOTALS_SCHEMA`` row per key."""
    return totals.select(*keys, *_measure_columns())


def _measure_columns(in_cents: bool = False) -> list[Column | str]:
    """Derive the four rollup measures from ``unique_users`` and the additive summary columns."""
    revenue = money.exact_decimal_total() if in_cents else money.total()
    avg_price = F.try_divide(money.total(), "priced")
    return [
        "events",
        "unique_users",
        revenue.alias("revenue"),
        avg_price.alias("avg_price"),
    ]


def compute_cumulative_rollups(
    summaries: DataFrame, keys: Sequence[str], batches: Sequence[int], start_batch: int
) -> DataFrame:
    """Compute the cumulative rollup after each of ``batches``, from ``start_batch`` onward.

    ``summaries`` holds one summary per ``batch_no``, where null denotes the initial load. Each user
    is counted in the first batch they appear in, which makes the batches additive, so only the
    small per-batch totals need to be accumulated.
    """
    in_scope = summaries.where(
        F.col("batch_no").isNull() | F.col("batch_no").isin(list(batches))
    )
    window = Window.partitionBy(*keys, "user_word").orderBy("batch_no")
    seen_bits = F.bit_or("user_bits").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        in_scope.withColumn("seen", seen_bits)
        .groupBy(F.col("batch_no").alias("since"), *keys)
        .agg(
            count_set_bits("user_bits & ~coalesce(seen, 0L)").alias("unique_users"),
            *sums(),
        )
    )
    exploded = deltas.withColumn(
        "batch_no", F.explode(F.lit([n for n in batches if n >= start_batch]))
    )
    totals = (
        exploded.where("since IS NULL OR since <= batch_no")
        .groupBy("batch_no", *keys)
        .agg(*sums(["unique_users"]), *sums())
    )
    return totals.select("batch_no", *keys, *_measure_columns())
