"""Upsert deliveries into the log: the latest delivery of an id replaces all its existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.bitsets import collect_bits, count_set_bits, word_index
from shoptally.operators.reconcile import SIDES, compare_measures
from shoptally.operators.skew import LookupTable
from shoptally.schemas import EVENT_COLUMNS

VALUE_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "id")


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest row for each non-null id, by ``batch_no`` and then ``arrival_id``."""
    values = F.struct(*(name for name in deliveries.columns if name != "id"))
    latest = F.max_by(values, F.struct("batch_no", "arrival_id")).alias("newest")
    return (
        deliveries.where("id IS NOT NULL")
        .groupBy("id")
        .agg(latest)
        .select("id", "newest.*")
    )


class Correction:
    """An upsert of deliveries into a log, exposing the removed, added and resulting rows."""

    def __init__(self, log: DataFrame, deliveries: DataFrame) -> None:
        delivered_ids = deliveries.where("id IS NOT NULL").select("id").distinct()
        self._ids = LookupTable(
            delivered_ids.withColumn("replaced", F.lit(True)), ["id"]
        )
        self._log = log.select(*EVENT_COLUMNS)
        self.added = get_latest_versions(deliveries).select(*EVENT_COLUMNS)

    def removed(self) -> DataFrame:
        """Return the log rows that are replaced by a delivery."""
        return self._ids.join(self._log, "left_semi")

    def corrected(self) -> DataFrame:
        """Return the log with the deliveries upserted."""
        return self._ids.join(self._log, "left_anti").unionByName(self.added)

    def changes(self) -> DataFrame:
        """Return the removed rows with ``sign`` -1 and the added rows with ``sign`` 1."""
        removed = self.removed().withColumn("sign", F.lit(-1))
        return removed.unionByName(self.added.withColumn("sign", F.lit(1)))

    def both_sides(self) -> DataFrame:
        """Return each row once, flagged as present before (``in_left``) or after (``in_right``)."""
        existing = self._ids.join(self._log, "left").selectExpr(
            *EVENT_COLUMNS, "true AS in_left", "replaced IS NULL AS in_right"
        )
        added = self.added.selectExpr("*", "false AS in_left", "true AS in_right")
        return existing.unionByName(added)


def compare_before_and_after(correction: Correction, keys: Sequence[str]) -> DataFrame:
    """Compare the rollups of the original and corrected logs by key.

    The two logs share nearly all their rows, so one aggregation computes both sides. This shuffles
    half as much as two separate rollups and avoids a join. Revenue is exact to the cent.
    """
    partial_aggs, final_aggs = [], []
    for side in SIDES:
        partial_aggs += [
            F.expr(f"count_if(in_{side}) AS {side}_events"),
            collect_bits(f"if(in_{side}, user_id, NULL)").alias(f"{side}_bits"),
            F.struct(*money.sum_price_components(f"if(in_{side}, price, NULL)")).alias(
                side
            ),
        ]
        event_count = F.sum(f"{side}_events")
        measures = F.struct(
            event_count.alias("events"),
            count_set_bits(f"{side}_bits").alias("unique_users"),
            money.exact_decimal_total(f"sum({side}.bulk)", f"sum({side}.cents)").alias(
                "revenue"
            ),
        )
        final_aggs.append(F.when(event_count > 0, measures).alias(side))
    partials = (
        correction.both_sides().groupBy(*keys, word_index("user_id")).agg(*partial_aggs)
    )
    return compare_measures(partials.groupBy(*keys).agg(*final_aggs))
