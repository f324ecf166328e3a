"""Attribute the difference between the original and corrected rollups to a few data slices."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.times import day_literal, parse_date
from shoptally.operators.corrections import Correction
from shoptally.operators.summary import sums
from shoptally.sources.storage import materialize, empty_dataframe

SLICE_COLUMNS = ("event_day", "country", "category", "product_id")
EXPLANATION_SCHEMA = (
    "place int, sliced_by string, event_day date, country string, category string, "
    "product_id bigint, events_change bigint, revenue_change double, explained_share double, "
    "cumulative_share double, log_share double"
)
REMAINDER = "remainder"

# Maps each change measure to the baseline measure of the log that it is compared against.
_CHANGE_TO_BASELINE_COLUMNS = {
    "events_change": "log_events",
    "revenue_change": "log_revenue",
}
_SLICES_PER_RANKING = 200


@dataclass(frozen=True)
class Slice:
    """A cube slice, defined by fixed values for some of the slice columns, with its totals."""

    values: dict[str, object]
    totals: Row

    @classmethod
    def from_cube(cls, row: Row) -> "Slice":
        """Build a slice from a cube row, whose ``open_columns`` is the ``grouping_id`` bitmask."""
        grouping_bits = format(row.open_columns, f"0{len(SLICE_COLUMNS)}b")
        fixed_columns = [
            name for name, bit in zip(SLICE_COLUMNS, grouping_bits) if bit == "0"
        ]
        return cls({name: row[name] for name in fixed_columns}, row)

    def contains(self, other: "Slice") -> bool:
        """Return whether every cell of ``other`` belongs to this slice."""
        return self.values.items() <= other.values.items()

    def overlaps(self, other: "Slice") -> bool:
        """Return whether a cell can belong to both slices."""
        return all(
            other.values.get(name, value) == value
            for name, value in self.values.items()
        )

    def covers_cell(self) -> Column:
        """Build a null-safe predicate that matches this slice's cells."""
        predicate = F.lit(True)
        for name, value in self.values.items():
            literal = day_literal(value) if isinstance(value, date) else F.lit(value)
            predicate &= F.col(name).eqNullSafe(literal)
        return predicate


def explain_mismatch(
    log: DataFrame,
    deliveries: DataFrame,
    max_slices: int = 10,
    goal: float = 0.8,
    min_share: float = 0.01,
) -> DataFrame:
    """Attribute the difference to up to ``max_slices`` slices of day, country, category and product.

    The difference is the absolute change in events and revenue per cell (a combination of all four
    columns), so a redelivered row contributes nothing and opposite changes in two cells do not
    cancel out. A slice fixes the columns named in ``sliced_by``. Slices are selected greedily, by
    how far their share of the difference exceeds their share of the log, until the explained share
    reaches ``goal``. Both shares weight events and revenue equally, so no slice is favoured for its
    size or prices. Each row counts only cells not covered by an earlier slice, and a final
    ``remainder`` row covers all other cells, so the shares sum to 1.
    """
    deltas = _compute_cell_deltas(Correction(log, deliveries).changes())
    delta_shares = _measure_shares(deltas, _CHANGE_TO_BASELINE_COLUMNS)
    if not delta_shares:
        return empty_dataframe(log.sparkSession, EXPLANATION_SCHEMA)
    cells = _combine_with_baseline(
        deltas.withColumn("share", _mean_share(delta_shares)), log, min_share
    )
    cells = cells.withColumn(
        "log_share",
        _mean_share(
            _measure_shares(cells, map(_CHANGE_TO_BASELINE_COLUMNS.get, delta_shares))
        ),
    )

    slices, remaining = [], cells
    for cube_slice in _select_best_slices(cells, min_share):
        slices.append(cube_slice)
        remaining = remaining.where(~cube_slice.covers_cell())
        if (
            len(slices) == max_slices
            or sum(selected.totals.share for selected in slices) >= goal
        ):
            break
    slices.append(
        Slice(
            {},
            remaining.agg(*sums([*_CHANGE_TO_BASELINE_COLUMNS, "share", "log_share"]))
            .fillna(0)
            .first(),
        )
    )

    cumulative_shares = accumulate(cube_slice.totals.share for cube_slice in slices)
    report = [
        (
            rank,
            ",".join(cube_slice.values) or REMAINDER,
            *map(cube_slice.values.get, SLICE_COLUMNS),
        )
        + (cube_slice.totals.events_change, cube_slice.totals.revenue_change)
        + (cube_slice.totals.share, cumulative_share, cube_slice.totals.log_share)
        for rank, (cube_slice, cumulative_share) in enumerate(
            zip(slices, cumulative_shares), 1
        )
    ]
    return log.sparkSession.createDataFrame(report, EXPLANATION_SCHEMA).coalesce(1)


def _compute_cell_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in events and revenue for each cell."""
    totals = (
        changes.withColumn("event_day", parse_date())
        .groupBy(*SLICE_COLUMNS)
        .agg(
            F.expr("sum(sign) AS events_change"),
            *money.sum_price_components("(sign * price)"),
        )
    )
    revenue_change = F.coalesce(money.total(), F.lit(0.0)).alias("revenue_change")
    return materialize(totals.select(*SLICE_COLUMNS, "events_change", revenue_change))


def _combine_with_baseline(
    deltas: DataFrame, log: DataFrame, min_share: float
) -> DataFrame:
    """Combine the cell deltas with baseline totals from the log.

    Products with less than ``min_share`` of the difference cannot define a slice, so they are
    grouped as ``pooled``. This keeps the result size independent of the number of products.
    """
    products = (
        deltas.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*sums(["share"]))
    )
    # Safe to collect: at most 1 / min_share products can reach the threshold.
    top_product_ids = [
        row.product_id for row in products.where(F.col("share") >= min_share).collect()
    ]
    keep_product_id = F.col("product_id").isNull() | F.col("product_id").isin(
        top_product_ids
    )
    baseline = log.withColumn("event_day", parse_date()).selectExpr(
        *SLICE_COLUMNS, "1L AS log_events", "abs(price) AS log_revenue"
    )
    combined = deltas.unionByName(baseline, allowMissingColumns=True).withColumns(
        {
            "pooled": ~keep_product_id,
            "product_id": F.when(keep_product_id, F.col("product_id")),
        }
    )
    measures = [
        *_CHANGE_TO_BASELINE_COLUMNS,
        "share",
        *_CHANGE_TO_BASELINE_COLUMNS.values(),
    ]
    totals = combined.groupBy(*SLICE_COLUMNS, "pooled").agg(*sums(measures))
    return materialize(totals.fillna(0, measures))


def _measure_shares(cells: DataFrame, measures: Iterable[str]) -> dict[str, Column]:
    """Return a cell's share of each measure's absolute total, skipping all-zero measures."""
    totals = cells.agg(*(F.sum(F.abs(name)).alias(name) for name in measures)).first()
    return {
        name: F.abs(name) / total for name, total in totals.asDict().items() if total
    }


def _mean_share(shares: dict[str, Column]) -> Column:
    return sum(shares.values(), F.lit(0.0)) / max(len(shares), 1)


def _select_best_slices(cells: DataFrame, min_share: float) -> Iterator[Slice]:
    """Yield slices greedily, re-ranking when a candidate partially overlaps a selected slice."""
    while ranking := _rank_slices(cells, min_share):
        selected = []
        for candidate in ranking:
            if any(earlier.contains(candidate) for earlier in selected):
                continue
            if any(earlier.overlaps(candidate) for earlier in selected):
                break
            selected.append(candidate)
            cells = cells.where(~candidate.covers_cell())
            yield candidate


def _rank_slices(cells: DataFrame, min_share: float) -> list[Slice]:
    """Return the top slices by excess share, breaking ties in favour of more specific slices."""
    slices = cells.cube(*SLICE_COLUMNS).agg(
        F.grouping_id().alias("open_columns"),
        F.expr("any(pooled) AND grouping(product_id) = 0 AS unnamed"),
        *sums([*_CHANGE_TO_BASELINE_COLUMNS, "share", "log_share"]),
    )
    excess_share = F.round(F.col("share") - F.col("log_share"), 9)
    candidates = slices.where(
        ~F.col("unnamed") & (F.col("share") >= min_share) & (excess_share > 0)
    )
    ranking = candidates.orderBy(excess_share.desc(), "open_columns", *SLICE_COLUMNS)
    return [Slice.from_cube(row) for row in ranking.take(_SLICES_PER_RANKING)]
