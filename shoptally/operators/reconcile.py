"""Key-by-key reconciliation of two rollups, stored as tables or as arrays in run records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.schemas import DIMENSIONS

# Revenues match if their absolute difference is less than this.
REVENUE_TOLERANCE = 0.01

COMPARED_MEASURES = ("events", "unique_users", "revenue")
SIDES = ("left", "right")
STATUSES = ("match", "differs", "left_only", "right_only")


def compare_measures(
    pairs: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Flatten the ``left`` and ``right`` measure structs side by side and add a ``status`` column.

    A null struct means that side is missing. Sides match if their counts are equal and revenues
    differ by less than ``tolerance``; equality is null-safe. The status is null if both are missing.
    """
    status_expr = f"""CASE
        WHEN left IS NULL AND right IS NULL THEN NULL
        WHEN right IS NULL THEN 'left_only'
        WHEN left IS NULL THEN 'right_only'
        WHEN left.events <=> right.events AND left.unique_users <=> right.unique_users
            AND (left.revenue <=> right.revenue OR abs(left.revenue - right.revenue) < {tolerance})
        THEN 'match'
        ELSE 'differs' END AS status"""
    measure_exprs = [
        f"{side}.{measure} AS {side}_{measure}"
        for measure in COMPARED_MEASURES
        for side in SIDES
    ]
    return pairs.selectExpr(*_columns_except(pairs, SIDES), *measure_exprs, status_expr)


def verdict(comparison: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Summarize a comparison with per-status, total and mismatch counts and an ``all_match`` flag."""
    return comparison.groupBy(*id_columns).agg(
        *(
            F.expr(f"count_if(status = '{status}') AS {status}_keys")
            for status in STATUSES
        ),
        F.expr("count(status) AS compared_keys"),
        F.expr("count_if(status != 'match') AS mismatches"),
        F.expr("count_if(status != 'match') = 0 AS all_match"),
    )


def compare_rollups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: float = REVENUE_TOLERANCE,
) -> DataFrame:
    """Compare two rollup tables with a null-safe full outer join, returning one row per key."""
    join_key = F.struct(*keys).alias("key")
    measures = F.struct(*COMPARED_MEASURES)
    pairs = left.select(join_key, measures.alias("left")).join(
        right.select(join_key, measures.alias("right")), "key", "full_outer"
    )
    return compare_measures(pairs.select("key.*", *SIDES), tolerance)


def compare_runs(
    run_pairs: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Return one comparison row per run pair, dimension and key.

    ``run_pairs`` holds the rollup arrays in the ``left`` and ``right`` structs; its other columns
    identify the pair. If an array has duplicate keys, the last entry is used.
    """
    return compare_measures(
        _pair_entries(run_pairs).where("left IS NOT NULL OR right IS NOT NULL"),
        tolerance,
    )


def summarize_run_comparison(
    run_pairs: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Return one ``verdict`` summary row per run pair, including pairs with no keys."""
    return verdict(
        compare_measures(_pair_entries(run_pairs), tolerance),
        _columns_except(run_pairs, SIDES),
    )


def _pair_entries(run_pairs: DataFrame) -> DataFrame:
    """Pair each key's ``left`` and ``right`` entries with an in-row merge that avoids a shuffle.

    In addition to one row per key, each run pair yields at least one row with both sides null.
    """
    id_columns = _columns_except(run_pairs, SIDES)
    merged_arrays = run_pairs.select(
        *id_columns, F.inline(F.array(*map(_merge_sorted_entries, DIMENSIONS)))
    )
    with_neighbours = F.arrays_zip(
        F.array_prepend("merged", None).alias("before"),
        F.col("merged").alias("entry"),
        F.slice("merged", 2, F.size("merged")).alias("after"),
    )
    entries = merged_arrays.select(*id_columns, "dimension", F.inline(with_neighbours))
    same_key_neighbours = {
        name: F.expr(f"if({name}.group_key <=> entry.group_key, {name}, NULL)")
        for name in ("before", "after")
    }
    is_last_left = "entry.turn < 0 AND (after IS NULL OR after.turn > 0)"
    is_right_only = "entry.turn > 0 AND before IS NULL"
    return entries.withColumns(same_key_neighbours).selectExpr(
        *id_columns,
        "dimension",
        "entry.group_key",
        f"CASE WHEN {is_last_left} THEN entry END AS left",
        f"CASE WHEN {is_last_left} THEN after WHEN {is_right_only} THEN entry END AS right",
    )


def _merge_sorted_entries(dimension: str) -> Column:
    """Merge both sides' entries for one dimension, sorted by key and the ``turn`` tiebreaker.

    ``turn`` counts up to -1 for left entries and down to 1 for right entries, so a key's last left
    entry sorts immediately before its last right entry.
    """
    side_arrays = []
    for side, sign in zip(SIDES, (-1, 1)):
        rollup_array = F.col(f"{side}.by_{dimension}")
        entries = F.arrays_zip(
            rollup_array[dimension].alias("group_key"),
            F.sequence(sign * F.size(rollup_array), F.lit(sign)).alias("turn"),
            *(rollup_array[measure].alias(measure) for measure in COMPARED_MEASURES),
        )
        side_arrays.append(
            F.when(F.size(rollup_array) > 0, entries).otherwise(F.array())
        )
    merged = F.sort_array(F.concat(*side_arrays))
    return F.struct(F.lit(dimension).alias("dimension"), merged.alias("merged"))


def _columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded]
