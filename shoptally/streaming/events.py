"""Event-level streaming jobs: deduplication and abandoned cart tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.times import SECONDS_PER_DAY, from_epoch_seconds, time_bucket
from shoptally.operators.journeys import (
    get_cart_additions,
    mark_purchased,
    get_purchases,
)
from shoptally.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shoptally.sources.storage import materialize_as_parquet
from shoptally.sources.versioned import VersionedTable
from shoptally.streaming.job import IDS_PER_RANGE, BatchTable, StreamJob

# Ranges beyond this count share buckets, which bounds the list of buckets that a batch touches.
_NUM_BUCKETS = 65_521


class EventDeduplicationJob(StreamJob):
    """Write each distinct event row exactly once, no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep the whole log in the state store and shuffle all copies of a row
    to one task. This job deduplicates against the output table instead. The table is partitioned
    into buckets (the ``shelf`` column) by ranges of ``range_ids`` ids, or by event month if the id
    is null. Duplicates share a bucket, so a batch is compared only with the buckets it touches.
    """

    def __init__(
        self, spark: SparkSession, path: str, range_ids: int = IDS_PER_RANGE
    ) -> None:
        super().__init__(spark, path)
        self._range_ids = range_ids
        self._table = BatchTable(spark, f"{path}/events", f"{EVENT_SCHEMA}, shelf int")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add the ``shelf`` partition column."""
        id_bucket = f"pmod(id DIV {self._range_ids}, {_NUM_BUCKETS})"
        month_bucket = f"-1 - pmod(hash(left(event_time, 7)), {_NUM_BUCKETS})"
        return stream_df.selectExpr(
            *EVENT_COLUMNS, f"int(coalesce({id_bucket}, {month_bucket})) AS shelf"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the distinct rows that did not appear in an earlier batch."""
        buckets = [row.shelf for row in batch_df.select("shelf").distinct().collect()]
        existing_df = self._table.read().where(F.col("stream_batch") < batch_id)
        combined_df = batch_df.unionByName(
            existing_df.where(F.col("shelf").isin(buckets)), True
        )
        counts_df = combined_df.groupBy(*batch_df.columns).agg(
            F.count("stream_batch").alias("stored")
        )
        new_df = counts_df.where("stored = 0").drop("stored").hint("rebalance", "shelf")
        self._table.append(new_df, batch_id, folder_by="shelf")

    def read(self) -> DataFrame:
        """Read the deduplicated events."""
        return self._table.read().select(*EVENT_COLUMNS)


class AbandonedCartsJob(StreamJob):
    """Track cart additions that so far have no matching purchase within one day.

    Purchases are retained because a cart can arrive after its matching purchase. Both are stored
    in time order, and a purchase can only match carts from the same or the previous day. A batch
    therefore rewrites only those days' files, and reads only purchases on days its carts can match.
    """

    KEYS = ("user_id", "product_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        base_schema = "user_id bigint, product_id bigint, second bigint, day bigint"
        self._purchases = BatchTable(spark, f"{path}/purchases", base_schema)
        self.open = VersionedTable(
            spark, f"{path}/carts", f"{base_schema}, price double", "second"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to cart additions and purchases with non-null user and product ids."""
        return stream_df.where("event_type IN ('add_to_cart', 'purchase')").dropna(
            subset=self.KEYS
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert the batch's unpurchased carts and delete the carts that match its purchases.

        Only new carts need checking against earlier purchases; stored carts were already checked.
        """
        day = time_bucket("second", SECONDS_PER_DAY)
        purchases_df = get_purchases(batch_df).withColumn("day", day)
        self._purchases.append(purchases_df.sortWithinPartitions("second"), batch_id)
        new_carts_df = materialize_as_parquet(
            get_cart_additions(batch_df).withColumn("day", day)
        )
        cart_days = [row.day for row in new_carts_df.select("day").distinct().collect()]
        in_window = F.col("day").isin(
            [*cart_days, *(cart_day + 1 for cart_day in cart_days)]
        )
        candidate_purchases_df = self._purchases.read().where(
            (F.col("stream_batch") == batch_id) | in_window
        )

        def merge_open_carts(existing_df: DataFrame) -> DataFrame:
            grouped_carts = existing_df.unionByName(new_carts_df).groupBy(
                *self.KEYS, "second", "day"
            )
            flagged_df = mark_purchased(
                grouped_carts.agg(F.max("price").alias("price")), candidate_purchases_df
            )
            return flagged_df.where("NOT purchased")

        new_purchases_df = self._purchases.read_batch(batch_id)
        purchase_keys_df = new_purchases_df.selectExpr(
            "explode(array(day - 1, day)) AS day", *self.KEYS
        )
        self.open.merge(
            purchase_keys_df.union(new_carts_df.select(*purchase_keys_df.columns)),
            merge_open_carts,
        )

    def read(self) -> DataFrame:
        """Read the abandoned carts."""
        cart_time = from_epoch_seconds(F.col("second")).alias("cart_time")
        return self.open.read().select(*self.KEYS, cart_time, "price")
